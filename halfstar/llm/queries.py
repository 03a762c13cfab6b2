"""Jobs that run the corpus operators over full tables. Each is called as ``job(spark, data_dir)``.

All jobs use production settings. Where an operator's output is large, the job returns a hash of it instead.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import with_columns, select_columns
from halfstar.llm.bpe import Codec
from halfstar.llm.html_extraction import extract_main_text
from halfstar.llm.jaccard_join import group_near_duplicates
from halfstar.llm.line_dedup import LineDedupConfig, deduplicate_lines
from halfstar.llm.lm_scoring import train_language_model
from halfstar.llm.manifest import Manifest
from halfstar.llm.mixing import MixConfig, plan_mix
from halfstar.llm.packing import split_documents, pack_pieces
from halfstar.llm.personal_data import find_personal_data, train_tagger
from halfstar.llm.personal_data_examples import generate_labelled_examples
from halfstar.llm.personal_data_rules import PATTERNS
from halfstar.llm.quality import QualityRules, evaluate_quality
from halfstar.llm.shingles import SimilarityConfig
from halfstar.llm.spelling import VariantRules, group_variants, extract_words
from halfstar.llm.substring_dedup import SubstringDedupConfig, remove_repeated_passages
from halfstar.llm.top_k import quantise, top_k_search
from halfstar.llm.vocabularies import Vocabulary
from halfstar.sources.tables import get_table_path

NEAR_DUPLICATE_CONFIG = SimilarityConfig(width=3, threshold=Fraction(90, 100))
LINE_DEDUP_CONFIG = LineDedupConfig(min_chars=20, min_docs=3)
MIX_CONFIG = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
VARIANT_RULES = VariantRules(min_length=7, min_count=2, dominance=10)
IS_HELD_OUT = "crc32(string(doc_id)) % 7 <=> 2"


def read_input(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its size, at 90% Jaccard similarity of three-word shingles."""
    groups_df = group_near_duplicates(
        read_input(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "component_size")


def near_copy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and direct link count. Counting links is costly for large groups."""
    groups_df = group_near_duplicates(
        read_input(spark, data_dir), NEAR_DUPLICATE_CONFIG, count_links=True
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "n_links")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents, returning per-document counts and a hash of the remaining text."""
    deduplicated_df = deduplicate_lines(
        read_input(spark, data_dir).select("doc_id", "text"), LINE_DEDUP_CONFIG
    )
    return select_columns(
        deduplicated_df, "doc_id", "n_lines", "n_dropped", kept_sha256="sha2(text, 256)"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the size of the corpus."""
    plan_df = with_columns(
        plan_mix(read_input(spark, data_dir), MIX_CONFIG),
        row="explode(sequence(1, n_rows))",
    )
    return select_columns(
        plan_df,
        "doc_id",
        "size",
        "source_size",
        "target",
        taken="copies * size",
        source="source",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 1,024-token sequences."""
    return packing_manifest(read_input(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, returning each piece with a checksum instead of its token IDs."""
    pieces_df = split_documents(
        docs, Vocabulary.from_file(BYTE_VOCABULARY), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        with_columns(pieces_df, ids_crc32="crc32(ids)").drop("ids"), SEQUENCE_TOKENS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 6/7 of the corpus. Null IDs are never held out."""
    docs = read_input(spark, data_dir)
    model = train_language_model(docs.filter(f"NOT ({IS_HELD_OUT})"))
    scores_df = with_columns(
        model.score(docs), held_out=IS_HELD_OUT, train_tokens=f"{model.n_tokens}L"
    )
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash of the rule-based matches."""
    tagger = train_tagger(generate_labelled_examples(spark))
    tagged_docs = find_personal_data(
        read_input(spark, data_dir).select("doc_id", "text"), tagger
    )
    spans_sql_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return select_columns(
        with_columns(tagged_docs, base="filter(spans, span -> span.by_rule)"),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(base, span -> span.kind = '{kind}')))"
            for kind in PATTERNS
        },
        base_sha256=f"sha2({spans_sql_template.format('base')}, 256)",
        spans=spans_sql_template.format("spans"),
    )


def quality_rules() -> QualityRules:
    """Build quality rules with two public vocabularies: one with byte fallback and one byte-level."""
    filenames = {"piece": PIECE_VOCABULARY, "byte": BYTE_VOCABULARY}
    return QualityRules(
        {
            prefix: Vocabulary.from_file(filename)
            for prefix, filename in filenames.items()
        }
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and any rejection reason."""
    evaluated_df = evaluate_quality(read_input(spark, data_dir), quality_rules()).drop(
        "digest"
    )
    leading_cols = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    return evaluated_df.select(*leading_cols, *evaluated_df.drop(*leading_cols).columns)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = extract_main_text(
        read_input(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return select_columns(
        pages_df, "page_id", "url", "text", n_chars="bigint(length(text))"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier, returning per-document byte counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_input(spark, data_dir).select("doc_id", "text"),
        SubstringDedupConfig(window=100),
    )
    n_removed = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    return select_columns(
        deduplicated_df,
        "doc_id",
        n_bytes=f"length(kept) + {n_removed}",
        n_removed=n_removed,
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th embedding, after quantising to steps of 1/256."""
    vectors_df = quantise(read_input(spark, data_dir, "embeddings"), steps=256)
    return top_k_search(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree over the corpus and verify each document's inclusion proof against the root."""
    docs = read_input(spark, data_dir)
    return audit_report(Manifest.build(docs), docs)


def audit_report(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify documents against the manifest, returning each one's recorded leaf and a hash instead of its proof."""
    siblings_expr = (
        "array_join(transform(proof, step -> concat_ws('', step.left, step.right)), '')"
    )
    results_df = with_columns(
        manifest.verify(docs),
        leaf="listed_leaf",
        proof_sha256=f"sha2({siblings_expr}, 256)",
    )
    return results_df.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of its token IDs and decoded text."""
    docs = read_input(spark, data_dir).select("doc_id", "text")
    return select_columns(
        Codec.fit(docs, Vocabulary.from_file(WORD_VOCABULARY)).encode(
            docs, decoded=True
        ),
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sufficiently long word with its much more frequent spelling at edit distance 1, if there is one."""
    return group_variants(extract_words(read_input(spark, data_dir)), VARIANT_RULES)
