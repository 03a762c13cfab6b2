"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes the Spark session, the output of the previous stage, and the data directory. All stages but the last
preserve the input schema. This module is part of ``halfstar.llm``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.jaccard_join import drop_near_copies
from halfstar.llm.line_dedup import LineIndex
from halfstar.llm.mixing import mix_sources
from halfstar.llm.quality import filter_quality
from halfstar.llm.queries import (
    LINE_DEDUP_CONFIG,
    MIX_CONFIG,
    packing_manifest,
    quality_rules,
    read_input,
)
from halfstar.llm.shingles import SimilarityConfig
from halfstar.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows get the same result.

    Long texts are not truncated, and thresholds are inclusive. A null language is treated like any other language.
    Other columns pass through regardless of name, and empty input gives empty output.
    """
    return filter_quality(docs, quality_rules())


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents, and drop documents left with no words as a result.

    ``n_chars`` is recomputed from the new text. Rows with no removed lines are unchanged, even if their text is null or
    empty. Long texts are not truncated. Rows with the same id, including null, count as one document. Other columns
    pass through regardless of name, and empty input gives empty output.
    """
    return LineIndex.empty(spark, LINE_DEDUP_CONFIG).insert(docs).clean(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the smallest id in each group. Rows with no words are all kept.

    Long texts are shingled without truncation. Null ids sort last, and only one of any tied or identical rows is kept.
    Other columns pass through regardless of name, and empty input gives empty output.
    """
    return drop_near_copies(docs, SimilarityConfig(width=5, threshold=Fraction(4, 5)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, reaches its target share of words.

    Null and empty texts count as zero words, and long texts are never split. Duplicate rows share one random draw, and
    ties are broken by hash. Other columns pass through regardless of name, and empty input gives empty output.
    """
    return mix_sources(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row into sequences. An upsampled document is packed once per copy.

    A null or empty text yields only the end token, and long texts are split into chunks. A null id is treated like any
    other id. Other columns are ignored, and empty input gives empty output.
    """
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared working directory."""
    docs = read_input(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
