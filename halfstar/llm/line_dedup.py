"""Line-level deduplication across documents, using an index that supports inserts and deletes.

A ``LineIndex`` consists of four tables in the shared folder. Each is partitioned by its key, and an update reads only
the partitions that contain its lines or documents.

``references``  Occurrence counts per line key and document. A delete appends negative counts.
``holdings``    The same rows, partitioned by document instead of by line, so that a delete needs only ids.
``counts``      Keys that reach the document threshold, with their exact count and the document that retains them.
``shards``      Cuckoo filters of those keys, one per shard. Keys are added and removed as they cross the threshold.

Lines are prefiltered with the cuckoo filters, which use two bytes per slot, and only those that pass are joined to the
exact table. Deleting documents produces the same index as never having inserted them.
"""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.llm.arrays import offsets_to_parent_indices, find_run_offsets
from halfstar.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from halfstar.llm.joins import look_up, get_hot_key_threshold
from halfstar.llm.parted import Parted
from halfstar.llm.steps import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    Columns,
    Table,
    beside,
    select_keyed_texts,
    take_document_keys,
    map_slices,
    create_empty_df,
    materialise,
    unpack_doc_struct,
)
from halfstar.operators.lookup import get_broadcast_limit
from halfstar.sources import files

MAX_FILTER_LOAD = 0.85
LINES_PER_LANE = 500_000

# The two halves of a line key's 128-bit hash. The first selects the shard; the second is added to that shard's filter.
_KEY = ["high", "low"]
_LINE_SCHEMA = "doc_id long, digest long, line int, high long, low long"
_FILTER_SCHEMA = "shard long, content binary"
_TABLES = ("references", "holdings", "counts", "shards")
_COUNT_BYTES = 48
_LINES = "split(coalesce(doc.text, ''), '\\n')"


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key counts as repeated if it has at
    least ``min_chars`` code points and occurs in at least ``min_docs`` documents. ``buckets_per_shard`` and
    ``n_parts`` are powers of two and do not affect the result.
    """

    min_chars: int = 20
    min_docs: int = 3
    buckets_per_shard: int = 2**14
    n_parts: int = 2**10


@dataclass(frozen=True)
class LineIndex:
    """An immutable line index: ``insert`` and ``delete`` return a new index, and the original remains valid.

    Rows with the same ``doc_id`` count as one document. Null is a valid id and sorts before all others.
    """

    rules: LineDedupConfig
    references: Parted
    holdings: Parted
    counts: Parted
    shards: Parted
    n_repeated: int = 0
    n_shards: int = 1

    @classmethod
    def empty(
        cls, spark: SparkSession, rules: LineDedupConfig = LineDedupConfig()
    ) -> "LineIndex":
        """Create an empty index."""
        references = Parted(
            create_empty_df(spark, "high long, low long, doc_id long, n long"),
            "high",
            rules.n_parts,
        )
        counts = replace(
            references,
            empty=create_empty_df(
                spark, "high long, low long, n_docs long, keeper long"
            ),
        )
        shards = Parted(create_empty_df(spark, _FILTER_SCHEMA), "shard", rules.n_parts)
        return cls(
            rules,
            references,
            replace(references, key="xxhash64(doc_id)"),
            counts,
            shards,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by ``save``."""
        metadata = files.read_json(spark, f"{folder}/index.json")
        empty_index = cls.empty(spark, LineDedupConfig(**metadata.pop("rules")))
        return replace(
            empty_index,
            **metadata,
            **{
                name: getattr(empty_index, name).loaded(f"{folder}/{name}")
                for name in _TABLES
            },
        )

    @property
    def repeated(self) -> Table:
        """All repeated keys, with their ``n_docs`` and ``keeper``."""
        return Table(
            self.counts.read(), self.n_repeated, self.n_repeated * _COUNT_BYTES
        )

    @property
    def filters(self) -> DataFrame:
        """Each shard's serialised cuckoo filter, in the ``content`` column."""
        return self.shards.read()

    def save(self, folder: str) -> None:
        """Write the index to a new folder, compacting away deleted references."""
        live_references_df = materialise(
            _net_reference_counts(self.references.read())
        ).rows
        for name, df in zip(
            _TABLES,
            (live_references_df, live_references_df, self.repeated.rows, self.filters),
        ):
            getattr(self, name).save(df, f"{folder}/{name}")
        metadata = {
            "rules": asdict(self.rules),
            "n_repeated": self.n_repeated,
            "n_shards": self.n_shards,
        }
        files.write_json(
            live_references_df.sparkSession, f"{folder}/index.json", metadata
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the documents' lines to the index. Reinserting a document does not change deduplication results."""
        return self._changed_by(
            select_columns(self._lines(docs), *_KEY, "doc_id", n="1L")
        )

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove the documents with these ``doc_id`` values from the index; unknown ids are ignored."""
        deleted_ids = materialise(
            select_columns(docs, doc_id="bigint(doc_id)").distinct()
        )
        references_df = self.holdings.read(self.holdings.parts_of(deleted_ids.rows))
        ids_df = deleted_ids.renamed("gone").lookup
        return self._changed_by(
            with_columns(
                references_df.join(
                    ids_df, references_df.doc_id.eqNullSafe(ids_df.gone), "left_semi"
                ),
                n="-n",
            )
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop each repeated line from ``text``, except in the document with the largest id that contains it.

        Adds ``n_lines`` and ``n_dropped``, replacing any columns with those names. Every row is returned once, with its
        other columns unchanged. A null or empty text counts as one empty line and is returned empty. Very long texts
        are held in memory in full, at a few times their size.
        """
        n_lines_expr = f"bigint(size({_LINES}))"
        return unpack_doc_struct(
            self._rewritten(docs),
            text="remaining",
            n_lines=n_lines_expr,
            n_dropped="coalesce(n_dropped, 0)",
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Deduplicate lines without adding columns.

        Rows that lose lines get an updated ``n_chars``, or are dropped if no words remain.
        """
        cleaned_df = self._rewritten(docs).filter(
            f"mask IS NULL OR remaining RLIKE r'{WORD_PATTERN}'"
        )
        updates = {"text": "remaining", "n_chars": "length(remaining)"}
        columns_to_update = [name for name in updates if name in docs.columns]
        return unpack_doc_struct(
            cleaned_df,
            **{
                name: f"IF(mask IS NULL, doc.{name}, {updates[name]})"
                for name in columns_to_update
            },
        )

    def _rewritten(self, docs: DataFrame) -> DataFrame:
        """Return each row as ``doc`` with its ``remaining`` text, plus ``mask`` and ``n_dropped`` if it loses lines."""
        dropped_lines_df = self._repeated_lines(docs).filter("NOT doc_id <=> keeper")
        line_numbers_df = aggregate_by(
            dropped_lines_df, *DOCUMENT_KEY, lines="sort_array(collect_set(line))"
        )
        segment_expr = "array_append(array_repeat(false, line - coalesce(get(lines, i - 1), -1) - 1), true)"
        mask_expr = f"flatten(transform(lines, (line, i) -> {segment_expr}))"
        masks = materialise(
            select_columns(
                line_numbers_df,
                *DOCUMENT_KEY,
                n_dropped="bigint(size(lines))",
                mask=mask_expr,
            )
        )
        remaining_expr = f"array_join(zip_with({_LINES}, mask, (line, is_dropped) -> IF(is_dropped, NULL, line)), '\\n')"
        return with_columns(
            beside(docs, masks.lookup),
            remaining=f"IF(mask IS NULL, coalesce(doc.text, ''), {remaining_expr})",
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        hash_lines = partial(_hash_lines, min_chars=self.rules.min_chars)
        return map_slices(select_keyed_texts(docs), lambda: hash_lines, _LINE_SCHEMA)

    def _changed_by(self, delta_df: DataFrame) -> "LineIndex":
        """Append a delta of references and recompute counts for the affected keys only."""
        delta_df = materialise(delta_df).rows
        parts = self.references.parts_of(delta_df)
        old_references_df = self.references.read(parts)
        old_counts_df = self.counts.read(parts)
        unchanged_df = old_counts_df
        if self.references.runs:
            affected_keys = materialise(delta_df.select(_KEY).distinct())
            old_references_df = look_up(
                old_references_df, affected_keys, *_KEY, how="inner"
            )
            unchanged_df = old_counts_df.join(affected_keys.lookup, _KEY, "left_anti")
        recounted_df = aggregate_by(
            _net_reference_counts(stack([old_references_df, delta_df])),
            *_KEY,
            n_docs="count(*)",
            keeper="max(doc_id)",
        )
        new_counts = materialise(
            stack(
                [unchanged_df, recounted_df.filter(f"n_docs >= {self.rules.min_docs}")]
            )
        )
        updated_index = replace(
            self,
            references=self.references.appended(delta_df, parts),
            holdings=self.holdings.appended(delta_df, self.holdings.parts_of(delta_df)),
            counts=self.counts.replaced(new_counts.rows, parts),
            n_repeated=self.n_repeated + new_counts.n_rows - old_counts_df.count(),
        )
        return updated_index._with_new_filters(old_counts_df, parts)

    def _with_new_filters(
        self, before: DataFrame, parts: frozenset[int]
    ) -> "LineIndex":
        """Add or remove the keys that crossed the threshold, rebuilding with more shards once the filters are full."""
        required_shards = math.ceil(
            self.n_repeated
            / (MAX_FILTER_LOAD * SLOTS_PER_BUCKET * self.rules.buckets_per_shard)
        )
        if required_shards > self.n_shards:
            resized_index = replace(
                self,
                shards=replace(self.shards, runs=()),
                n_shards=2 ** (required_shards - 1).bit_length(),
            )
            return resized_index._with_new_filters(
                self.counts.empty, self.counts.all_parts
            )
        deltas_df = stack(
            [
                select_columns(before, *_KEY, step="-1"),
                select_columns(self.counts.read(parts), *_KEY, step="1"),
            ]
        )
        changes_df = self._sharded(
            aggregate_by(deltas_df, *_KEY, step="sum(step)").filter("step != 0")
        )
        parts = frozenset(part % self.n_shards for part in parts)
        cogrouped = changes_df.groupBy("shard").cogroup(
            self.shards.read(parts).groupBy("shard")
        )
        filters_df = cogrouped.applyInArrow(
            partial(_update_filter, n_buckets=self.rules.buckets_per_shard),
            _FILTER_SCHEMA,
        )
        return replace(
            self, shards=self.shards.replaced(materialise(filters_df).rows, parts)
        )

    def _sharded(self, keys: DataFrame) -> DataFrame:
        return with_columns(keys, shard=f"pmod(high, {self.n_shards})")

    def _repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Return the lines with a repeated key, and its ``keeper``. Small filters are broadcast to prefilter lines."""
        spark = docs.sparkSession
        if self.n_shards * CuckooFilter.size_in_bytes(
            self.rules.buckets_per_shard
        ) > get_broadcast_limit(spark):
            return self._matched_in_lanes(materialise(self._sharded(self._lines(docs))))
        broadcast_filters = spark.sparkContext.broadcast(dict(self.filters.collect()))
        make_prefilter = partial(
            _make_line_prefilter, rules=self.rules, n_shards=self.n_shards
        )
        candidates_df = map_slices(
            select_keyed_texts(docs),
            lambda: make_prefilter(broadcast_filters.value),
            _LINE_SCHEMA,
        )
        return look_up(
            candidates_df, self.repeated, *_KEY, how="inner", weight="n_docs"
        )

    def _matched_in_lanes(self, lines: Table) -> DataFrame:
        """Match lines in evenly sized salt buckets (lanes), replicating each shard's filter and keys to its lanes."""
        lane_size = min(
            LINES_PER_LANE, get_hot_key_threshold(lines.n_rows, lines.rows.sparkSession)
        )
        lane_counts = materialise(
            aggregate_by(lines.rows, "shard", n_lanes=f"ceil(count(*) / {lane_size})")
        )
        lane_expr = "pmod(xxhash64(doc_id, digest, line), n_lanes)"
        salted_df = with_columns(
            look_up(lines.rows, lane_counts, "shard", weight="n_lanes"), lane=lane_expr
        ).drop("n_lanes")
        keys_df = aggregate_by(
            self._sharded(self.repeated.rows),
            "shard",
            keys="collect_list((high, low, keeper))",
        )
        shards_df = self.filters.join(keys_df, "shard").join(
            lane_counts.lookup, "shard"
        )
        replicated_df = select_columns(
            shards_df,
            "content",
            "keys",
            own_shard="shard",
            lane="explode(sequence(0L, n_lanes - 1))",
        )
        cogrouped = salted_df.groupBy("shard", "lane").cogroup(
            replicated_df.groupBy("own_shard", "lane")
        )
        match_lines = partial(
            _match_shard_lines, n_buckets=self.rules.buckets_per_shard
        )
        return cogrouped.applyInArrow(
            match_lines, "doc_id long, digest long, line int, keeper long"
        )


def deduplicate_lines(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Build an index from ``docs`` and apply ``LineIndex.deduplicate`` to them. Empty input returns no rows."""
    return LineIndex.empty(docs.sparkSession, rules).insert(docs).deduplicate(docs)


def _net_reference_counts(references: DataFrame) -> DataFrame:
    return aggregate_by(references, *_KEY, "doc_id", n="sum(n)").filter("n > 0")


def _hash_lines(batch: pa.RecordBatch, min_chars: int) -> Columns:
    lines = pc.split_pattern(batch["text"], "\n")
    offsets = lines.offsets.to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    digests = map(
        xxhash.xxh3_128_digest,
        keys.take(eligible_indices).cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    doc_indices = offsets_to_parent_indices(offsets)[eligible_indices]
    return {
        **take_document_keys(batch, doc_indices),
        "line": eligible_indices - offsets[doc_indices],
        "high": high,
        "low": low,
    }


def _update_filter(changes: pa.Table, stored: pa.Table, n_buckets: int) -> pa.Table:
    if not len(changes):
        return stored
    cuckoo_filter = CuckooFilter(n_buckets, *stored["content"].to_pylist())
    for delta, low in sorted(
        zip(changes["step"].to_pylist(), changes["low"].to_pylist())
    ):
        if delta < 0:
            cuckoo_filter.remove(low)
        else:
            cuckoo_filter.add(low)
    return pa.table(
        {"shard": changes["shard"][:1], "content": [cuckoo_filter.to_bytes()]}
    )


def _match_shard_lines(lines: pa.Table, shard: pa.Table, n_buckets: int) -> pa.Table:
    candidates = lines.filter(
        CuckooFilter(n_buckets, *shard["content"].to_pylist()).contains(
            lines["low"].to_numpy()
        )
    )
    keys = pa.Table.from_struct_array(shard["keys"].combine_chunks().flatten())
    return candidates.join(keys, _KEY, join_type="inner", use_threads=False).select(
        [*DOCUMENT_KEY, "line", "keeper"]
    )


def _make_line_prefilter(
    contents: dict[int, bytes], rules: LineDedupConfig, n_shards: int
) -> Callable[[pa.RecordBatch], Columns]:
    """Return a function that hashes and prefilters lines in one step.

    Chaining two Python steps would double the number of worker processes on every executor.
    """
    filters = {
        shard: CuckooFilter(rules.buckets_per_shard, content)
        for shard, content in contents.items()
    }

    def prefilter_lines(batch: pa.RecordBatch) -> Columns:
        lines = _hash_lines(batch, rules.min_chars)
        shard_ids = lines["high"] % n_shards
        is_candidate = np.zeros(len(shard_ids), bool)
        sort_order = np.argsort(shard_ids)
        for row_indices in filter(
            len, np.split(sort_order, find_run_offsets(shard_ids[sort_order])[1:-1])
        ):
            if cuckoo_filter := filters.get(shard_ids[row_indices[0]]):
                is_candidate[row_indices] = cuckoo_filter.contains(
                    lines["low"][row_indices]
                )
        return {
            name: values.take(np.flatnonzero(is_candidate))
            for name, values in lines.items()
        }

    return prefilter_lines
