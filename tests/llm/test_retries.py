"""Tests that results are unchanged when every task reading the documents fails partway through and is retried."""

from functools import partial

import pytest
from pyspark import TaskContext

from halfstar.llm.bpe import Codec
from halfstar.llm.jaccard_join import drop_near_copies
from halfstar.llm.line_dedup import deduplicate_lines
from halfstar.llm.manifest import Manifest
from halfstar.llm.mixing import MixConfig, mix_sources
from halfstar.llm.queries import LINE_DEDUP_CONFIG, WORD_VOCABULARY, audit_report
from halfstar.llm.spelling import group_variants, extract_words
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.vocabularies import Vocabulary
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    make_near_duplicate,
    generate_text,
    table,
)

OPERATORS = {
    "near_copies": drop_near_copies,
    "mixing": partial(mix_sources, recipe=MixConfig([1, 2])),
    "shared_lines": partial(deduplicate_lines, rules=LINE_DEDUP_CONFIG),
    "repeated_passages": remove_repeated_passages,
    "manifest": lambda docs: audit_report(Manifest.build(docs), docs),
    "token_ids": lambda docs: Codec.fit(
        docs, Vocabulary.from_file(WORD_VOCABULARY)
    ).encode(docs),
    "spelling": lambda docs: group_variants(extract_words(docs)),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retry_does_not_change_results(spark, operator):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch[:5]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch[5:]

    def run_operator(docs):
        return to_multiset(operator(docs).selectExpr("to_json(struct(*)) AS row"))

    texts = (
        f"{make_near_duplicate(generate_text(120, i % 20), 1, i)}\n{generate_text(8, 99)}"
        for i in range(60)
    )
    rows = [
        (doc_id, text, "xyz"[doc_id % 3], "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA).select(
        "doc_id", "text", "lang", "source", "n_chars"
    )
    expected = run_operator(docs)
    assert (
        expected
        and run_operator(docs.mapInArrow(fail_on_first_attempt, docs.schema))
        == expected
    )
