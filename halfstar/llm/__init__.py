"""Text corpus preparation for language model training. The rest of the library does not depend on this package.

``quality``          Filters documents using repetition metrics and tokenisation statistics from public vocabularies.
``line_dedup``       Removes lines shared by many documents, using an index that supports document deletion.
``jaccard_join``     Clusters near duplicates by the exact Jaccard similarity of their word shingles.
``substring_dedup``  Removes long substrings that occurred earlier in the corpus.
``personal_data``    Detects and redacts addresses, numbers, names and secrets.
``html_extraction``  Extracts the main content from web pages.
``lm_scoring``       Trains a small neural language model and scores documents with it.
``mixing``           Upsamples or downsamples sources to reach target weights.
``packing``          Packs tokenised documents into fixed-length sequences.
``top_k``            Runs exact inner-product search.
``manifest``         Builds a Merkle tree over a dataset, verifies rows against it, and compares versions.
``bpe``              Encodes and decodes token ids, using a compiled lexicon of frequent words.
``spelling``         Maps rare spellings to common ones at edit distance 1.
``queries``          Exposes each of the above as a job over a directory of tables.

Document operators require the columns ``doc_id`` (integer) and ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
