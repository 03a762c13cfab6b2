"""The corpus jobs and the pipeline, over the smallest sample tables and over odd and empty ones."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import cycle, groupby
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from halfstar.frames import select_columns
from halfstar.llm import queries, queries_sql
from halfstar.llm.__main__ import main
from halfstar.llm.vocabularies import Vocabulary
from halfstar.sources.workspace import materialize
from tests.compare import assert_tables_equal
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_near_duplicate,
    has_own_columns,
    generate_text,
    table,
    words_of,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEADING_COLUMNS = {
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.packed_sequences: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.personal_data_spans: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
}


@pytest.fixture(scope="module")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def result_of(spark, data_dir, tmp_path_factory):
    """What the command line writes for a job. Each job runs once."""

    @cache
    def run(job):
        folder = f"{tmp_path_factory.mktemp(job.__name__)}/result"
        main([job.__name__, "--data", data_dir, "--out", folder])
        return spark.read.parquet(folder)

    return run


@pytest.mark.parametrize(
    "job",
    [
        queries.near_copy_groups,
        queries.near_copy_links,
        queries.shared_lines,
        queries.nearest_vectors,
    ],
)
def test_job_matches_its_statement(spark, data_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(getattr(queries_sql, job.__name__.upper())))
    assert_tables_equal(job(spark, data_dir), expected)


@pytest.mark.parametrize("job", LEADING_COLUMNS)
def test_job_covers_its_whole_table(spark, data_dir, result_of, job):
    result = result_of(job)
    names = [column.split()[0] for column in LEADING_COLUMNS[job].split(", ")]
    assert ", ".join(map(" ".join, result.dtypes)).startswith(LEADING_COLUMNS[job])
    inputs = queries.read_input(
        spark, data_dir, "pages" if job is queries.page_texts else "documents"
    )
    assert (
        to_multiset(result.dropna(subset=names), names[0]).keys()
        == to_multiset(inputs, names[0]).keys()
    )


def test_the_mix_is_a_systematic_sample_of_each_source(
    spark, data_dir, texts, result_of
):
    draws = {
        "tie": "xxhash64(1, doc_id, xxhash64(text))",
        "offset": f"pmod(xxhash64(1, source), {2**24}) / {2**24}",
    }
    sources = defaultdict(list)
    for row in select_columns(
        queries.read_input(spark, data_dir), "doc_id", "source", **draws
    ).collect():
        sources[row.source, row.offset].append(
            (len(words_of(texts[row.doc_id])), row.tie, row.doc_id)
        )
    sizes = {
        source: sum(size for size, _, _ in members)
        for (source, _), members in sources.items()
    }
    targets = plain.compute_mix_targets(sizes)
    expected = []
    for (source, offset), members in sources.items():
        copies = plain.systematic_sample(
            len(members), targets[source] / sizes[source], offset
        )
        for (size, _, doc_id), n in zip(sorted(members), copies):
            expected.append((doc_id, size, sizes[source], targets[source], n * size))
    np.testing.assert_allclose(
        sorted(row[:5] for row in result_of(queries.source_mix).collect()),
        sorted(expected),
    )


def test_the_packed_pieces_are_the_tokens_of_each_text(texts, result_of):
    tokenizer = tokenizers.Tokenizer.from_buffer(
        Vocabulary.from_file(queries.BYTE_VOCABULARY).content
    )
    pieces = groupby(
        sorted(result_of(queries.packed_sequences).collect()), lambda row: row.doc_id
    )
    for text, (_, rows) in zip(texts.values(), pieces, strict=True):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        start = 0
        for number, row in enumerate(rows):
            length = 1024 if number else (len(ids) - 1) % 1024 + 1
            assert row[1:5] == (
                number,
                start,
                length,
                zlib.crc32(ids[start : start + length]),
            )
            start += length
        assert start == len(ids)


def test_the_language_model_holds_out_a_seventh_and_beats_its_base_there(
    texts, result_of
):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    scores = plain.unigram_scores(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], texts.values()
    )
    found = sorted(result_of(queries.language_model_scores).collect())
    np.testing.assert_allclose(
        [row[:6] for row in found],
        [(*key, *own) for key, own in zip(held_out.items(), scores)],
    )
    assert sum(row.score - row.base_score for row in found if row.held_out) > 0


def test_the_personal_data_report_lists_what_the_patterns_find(texts, result_of):
    for row in result_of(queries.personal_data_spans).collect():
        spans = plain.find_pii_spans(texts[row.doc_id])
        kinds, listed = Counter(kind for kind, _, _ in spans), [
            f"{kind}:{start}:{end}" for kind, start, end in spans
        ]
        assert row[1:6] == (
            *(kinds[kind] for kind in ("email", "ip", "card", "phone")),
            plain.sha256(",".join(listed)),
        )
        assert set(listed) <= set(row.spans.split(","))


def test_the_quality_report_has_the_base_measures(texts, result_of):
    for row in result_of(queries.quality_verdicts).collect():
        assert row[1:7] == plain.compute_base_metrics(texts[row.doc_id]) and not (
            row.kept and row.base_failed
        )


def test_the_page_texts_are_the_articles(spark, data_dir, result_of):
    pages = queries.read_input(spark, data_dir, "pages").collect()
    expected = (
        (row.page_id, row.url, text := plain.extract_article_text(row.html), len(text))
        for row in pages
    )
    assert to_multiset(result_of(queries.page_texts)) == to_multiset(expected)


def test_the_passage_report_hashes_what_is_left_of_each_text(texts, result_of):
    expected = []
    for (doc_id, text), (kept, spans) in zip(
        texts.items(), plain.remove_duplicate_substrings(texts.values(), 100)
    ):
        expected.append(
            (
                doc_id,
                len(text.encode()),
                len(text.encode()) - len(kept),
                len(spans),
                plain.sha256(kept),
            )
        )
    assert to_multiset(result_of(queries.repeated_passages)) == to_multiset(expected)


def make_documents(texts):
    sources = cycle(["a", "b", None])
    return [
        (doc_id, text, None, next(sources), len(text) if text else None)
        for doc_id, text in texts
    ]


def test_each_stage_acts_on_what_the_one_before_kept(spark):
    footer = "All rights reserved by the publisher"
    texts = {number: generate_text(200, number) for number in range(12)}
    texts |= {
        20: "too short",
        21: "again " * 50,
        22: make_near_duplicate(texts[1], 1, 1),
        23: texts[2],
    }
    texts |= {
        number: f"{generate_text(200, number)}\n{footer}" for number in (30, 31, 32)
    }
    texts |= dict.fromkeys((40, 41, 42), generate_text(200, 40))
    docs = table(spark, make_documents(texts.items()), SCHEMA)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    good, trimmed, distinct, mixed, packed = (
        [row.doc_id for row in rows] for rows in results
    )

    assert sorted(good) == sorted(texts.keys() - {20, 21})
    assert sorted(trimmed) == sorted({*good} - {40, 41})
    assert [row.doc_id for row in results[1] if footer in row.text] == [32]
    assert sorted(distinct) == sorted({*trimmed} - {22, 23})
    assert {*mixed} <= {*distinct} and abs(len(mixed) - 1.5 * len(distinct)) <= 3
    assert Counter(packed) == Counter(mixed)
    assert all(
        has_own_columns(row) and row.n_chars == len(row.text)
        for rows in results[:-1]
        for row in rows
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_takes_any_input(spark, name, texts):
    docs = table(spark, make_documents(texts), SCHEMA)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert bool(result.count()) == bool(texts)


def test_the_pipeline_packs_the_sample_without_gaps(spark, data_dir):
    ends = Counter()
    for row in sorted(
        corpus_pipeline.run(spark, data_dir).collect(), key=lambda row: row.offset
    ):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(
        ends.values()
    ) == queries.SEQUENCE_TOKENS and ends.total() > 0.95 * queries.SEQUENCE_TOKENS * len(
        ends
    )
