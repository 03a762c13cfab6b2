"""Distributed node id assignment for a trie too large for one machine. Ids are exact; no hashing is used.

Words are range-partitioned and sorted, and each task assigns ids to the nodes in its partition. A node that spans two
partitions lies on the path of the first word of one of them. These boundary words (``fences``) form a small trie whose
node ids are broadcast to all tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from halfstar.frames import with_columns, aggregate_by
from halfstar.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_raw_bytes,
    segment_sums,
    rebatch_by_key,
)
from halfstar.llm.steps import Table
from halfstar.sources.workspace import checkpoint_reliably

RANGE_BYTES = 2**22
ROOT = 0

# A node's id is partition id * _NODES_PER_RANGE + local id. Nodes on a boundary word's path have negative ids.
_NODES_PER_RANGE = 2**32


def with_shared_prefix_path(words: Table, spelling: str, name: str) -> DataFrame:
    """Add column ``name`` with each distinct word's trie path, from the root to the last node another word may share.

    ``spelling`` is the SQL expression for the trie key. Two words share a node if and only if they share its prefix.
    """
    spark = words.rows.sparkSession
    n_partitions = max(
        math.ceil(words.n_bytes / RANGE_BYTES), spark.sparkContext.defaultParallelism
    )
    sorted_words = (
        with_columns(words.rows, _key=spelling)
        .repartitionByRange(n_partitions, "_key")
        .sortWithinPartitions("_key")
    )
    partitioned_words = checkpoint_reliably(
        with_columns(sorted_words, _range="spark_partition_id()")
    )
    fences = (
        aggregate_by(partitioned_words, "_range", first="min(_key)")
        .toArrow()
        .sort_by("_range")
    )
    nodes, offsets = assign_node_ids(fences["first"].combine_chunks())
    broadcast_fences = spark.sparkContext.broadcast(
        fences.append_column("path", pa.ListArray.from_arrays(offsets, -nodes))
    )

    def add_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "_range"):
            partition_id = batch["_range"][0].as_py()
            adjacent_fences = broadcast_fences.value.slice(
                np.searchsorted(
                    broadcast_fences.value["_range"].to_numpy(), partition_id
                ),
                2,
            )
            paths = _build_shared_prefix_paths(
                batch["_key"], partition_id, adjacent_fences
            )
            yield batch.drop_columns(["_key", "_range"]).append_column(name, paths)

    return partitioned_words.mapInArrow(
        add_paths,
        StructType([*words.rows.schema, *StructType.fromDDL(f"{name} array<long>")]),
    )


def assign_node_ids(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the node id of each code point in the sorted ``words``, in level order from 1, and per-word offsets."""
    code_points = np.frombuffer(
        to_raw_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy()
    offsets = sizes_to_offsets(lengths)
    depths = ranges(0, lengths)
    previous_length = np.append(0, lengths)[offsets_to_parent_indices(offsets)]
    is_mismatch = (depths >= previous_length) | (
        code_points != code_points[np.arange(len(code_points)) - previous_length]
    )
    cumulative_mismatches = sizes_to_offsets(is_mismatch)
    is_new = cumulative_mismatches[1:] > np.repeat(
        cumulative_mismatches[offsets[:-1]], lengths
    )
    level_order = np.argsort(depths, kind="stable")
    nodes = np.empty(len(code_points), np.int64)
    nodes[level_order] = np.cumsum(is_new[level_order])
    return nodes, offsets


def _build_shared_prefix_paths(
    words: pa.Array, number: int, fences: pa.Table
) -> pa.Array:
    """Build the paths for partition ``number``. ``fences`` holds its boundary word and the next partition's, if any."""
    nodes, offsets = assign_node_ids(
        pa.concat_arrays([words, fences["first"][1:].combine_chunks().cast(words.type)])
    )
    is_shared = np.bincount(nodes) > 1
    global_ids = number * _NODES_PER_RANGE + np.arange(len(is_shared))
    for word_index, path in zip((0, len(words)), fences["path"].to_pylist()):
        fence_nodes = nodes[offsets[word_index] : offsets[word_index + 1]]
        global_ids[fence_nodes], is_shared[fence_nodes] = path, True
    nodes = nodes[: offsets[len(words)]]
    offsets = offsets[: len(words) + 1]
    shared_offsets = sizes_to_offsets(segment_sums(is_shared[nodes], offsets))
    paths = np.insert(global_ids[nodes[is_shared[nodes]]], shared_offsets[:-1], ROOT)
    return pa.ListArray.from_arrays(
        shared_offsets + np.arange(len(shared_offsets)), paths
    )
