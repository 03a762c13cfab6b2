"""Exact top-k maximum inner product search using tiled matrix multiplication.

Candidates are materialised once and not shuffled afterwards. Queries are hash-partitioned into blocks of bounded size,
which are broadcast one at a time. Each task reads its candidates in shards, multiplies them with the block tile by
tile, and keeps ``k`` candidates per query by partial selection. The per-task lists are then merged by tree
aggregation, so no task sees more than ``fan_in`` lists per query.

Each block's results are materialised before the next block starts, so completed blocks survive executor loss.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.frames import with_columns, measure, select_columns, stack, aggregate_by
from halfstar.llm.arrays import sizes_to_offsets, ranges
from halfstar.llm.steps import materialise

TILE_SCORES = 2**22
STRIP_COLUMNS = 128

_NO_SCORE = np.iinfo(np.int64).min
_LARGEST_SCORE = np.iinfo(np.int64).max
_QUERY = ("query_id", "digest")
# Hits store the bitwise complement of the id, so a descending sort breaks ties in favour of the smaller id.
_LIST_SCHEMA = (
    "query_id long, digest long, hits array<struct<score: long, not_id: long>>"
)


def quantise(embeddings: DataFrame, steps: int) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(steps * x)``, returning ``vec_id`` and the integer ``vector``.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    finite = embeddings.filter("forall(embedding, x -> abs(x) < double('Infinity'))")
    return select_columns(
        finite,
        "vec_id",
        vector=f"transform(embedding, x -> floor({steps} * double(x)))",
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = 2**22,
    fan_in: int = 16,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id, rank, vec_id, score``. Ties go to the smaller id.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with a null id, vector
    or component are dropped, and a query never matches its own id. Short vectors are zero-padded. Duplicate queries
    are deduplicated, while duplicate candidates are ranked separately. Scores that overflow 64 bits saturate. A query
    with no candidates produces no rows.
    """
    sc = candidates.sparkSession.sparkContext
    distinct_queries = materialise(
        with_columns(
            _filter_valid_vectors(queries).distinct(), digest="xxhash64(vector)"
        )
    )
    n_blocks = (
        math.ceil(
            distinct_queries.n_rows
            / _rows_per_block(distinct_queries.rows, block_components)
        )
        or 1
    )
    candidates = _materialise_for_parallelism(_filter_valid_vectors(candidates))
    shard_rows = _rows_per_block(candidates, block_components)
    n_tasks = candidates.rdd.getNumPartitions()

    def search_block(block_id: int) -> DataFrame:
        block = sc.broadcast(
            distinct_queries.rows.filter(
                f"pmod(xxhash64(vec_id, digest), {n_blocks}) = {block_id}"
            ).toArrow()
        )
        partial_lists = candidates.mapInArrow(
            lambda batches: _search_shards(
                block.value, _rebatch(batches, shard_rows), k
            ),
            _LIST_SCHEMA,
        )
        try:
            return materialise(
                _merge_top_k_lists(
                    with_columns(partial_lists, node="spark_partition_id()"),
                    n_tasks,
                    k,
                    fan_in,
                )
            ).rows
        finally:
            block.destroy()

    top_k_lists = stack(map(search_block, range(n_blocks)))
    hits = top_k_lists.selectExpr("query_id", "posexplode(hits) AS (place, hit)")
    return select_columns(
        hits, "query_id", rank="place + 1", vec_id="~hit.not_id", score="hit.score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return select_columns(
        valid_vectors, vec_id="bigint(vec_id)", vector="CAST(vector AS array<bigint>)"
    )


def _rows_per_block(vectors: DataFrame, block_components: int) -> int:
    """Return how many rows fit in a block, counting the id and padding each vector to the maximum length."""
    return max(
        block_components
        // measure(vectors, width="coalesce(max(size(vector)), 0) + 1").width,
        1,
    )


def _materialise_for_parallelism(vectors: DataFrame) -> DataFrame:
    """Materialise ``vectors`` with at least one partition per core, since multiplying costs far more than reading."""
    df = materialise(vectors).rows
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= n_cores
        else materialise(df.repartition(n_cores)).rows
    )


def _merge_top_k_lists(
    top_k_lists: DataFrame, n_nodes: int, k: int, fan_in: int
) -> DataFrame:
    top_k_sql = f"slice(sort_array(flatten(collect_list(hits)), false), 1, {k})"
    while n_nodes > 1:
        top_k_lists = aggregate_by(
            with_columns(top_k_lists, node=f"node div {fan_in}"),
            *_QUERY,
            "node",
            hits=top_k_sql,
        )
        n_nodes = math.ceil(n_nodes / fan_in)
    return top_k_lists


def _rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup a stream of batches into tables of ``n_rows`` rows. The last may be shorter, but none is empty."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        n_full = len(table) - len(table) % n_rows
        yield from (table.slice(start, n_rows) for start in range(0, n_full, n_rows))
        pending = table.slice(n_full).to_batches() if n_full < len(table) else []
    if pending:
        yield pa.Table.from_batches(pending)


def _search_shards(
    block: pa.Table, shards: Iterable[pa.Table], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k list of each query in ``block`` across all shards of one task."""
    top_k = np.zeros((2, len(block), 0), np.int64)
    for shard in shards:
        scores, ids = combined = np.concatenate(
            [top_k, _search_shard(block, shard, k)], axis=2
        )
        top_k = np.take_along_axis(
            combined, np.lexsort((ids, ~scores))[None, :, :k], axis=2
        )
    scores, ids = top_k
    is_hit = scores != _NO_SCORE
    hits = pa.StructArray.from_arrays(
        [scores[is_hit], ~ids[is_hit]], ["score", "not_id"]
    )
    hit_lists = pa.ListArray.from_arrays(sizes_to_offsets(is_hit.sum(axis=1)), hits)
    yield from pa.table(
        {"query_id": block["vec_id"], "digest": block["digest"], "hits": hit_lists}
    ).to_batches()


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and ids of each query's top ``k`` candidates within one shard."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _to_exact_matrices(
        block["vector"], shard["vector"]
    )
    columns = np.zeros((len(block), min(k, len(shard))), np.int64)
    scores = np.zeros_like(columns)
    self_match_starts = np.searchsorted(candidate_ids, query_ids)
    n_self_matches = (
        np.searchsorted(candidate_ids, query_ids, "right") - self_match_starts
    )
    tile_height = math.ceil(TILE_SCORES / max(len(shard), k * STRIP_COLUMNS))
    for start in range(0, len(block), tile_height):
        rows = slice(start, start + tile_height)
        tile = query_matrix[rows] @ candidate_matrix.T
        tile[
            np.repeat(np.arange(len(tile)), n_self_matches[rows]),
            ranges(self_match_starts[rows], n_self_matches[rows]),
        ] = -math.inf
        columns[rows], scores[rows] = _top_k_in_tile(tile, columns.shape[1])
    return scores, candidate_ids[columns]


def _top_k_in_tile(tile: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and scores of each row's ``k`` largest products.

    These always lie in the ``k`` column strips with the highest maxima, so only those strips are searched.
    """
    width = tile.shape[1]
    strip_maxima = _to_int_scores(
        np.maximum.reduceat(tile, np.arange(0, width, STRIP_COLUMNS), axis=1)
    )
    top_strips = np.sort(
        _top_k_indices(strip_maxima, min(k, strip_maxima.shape[1])), axis=1
    )
    columns = (
        top_strips[:, :, None] * STRIP_COLUMNS + np.arange(STRIP_COLUMNS)
    ).reshape(len(tile), -1)
    scores = _to_int_scores(
        np.take_along_axis(tile, columns.clip(max=width - 1), axis=1)
    )
    scores[columns >= width] = _NO_SCORE
    top_indices = _top_k_indices(scores, k)
    return np.take_along_axis(columns, top_indices, axis=1), np.take_along_axis(
        scores, top_indices, axis=1
    )


def _to_int_scores(products: np.ndarray) -> np.ndarray:
    """Convert products to 64-bit integers. Negative infinity marks a self-match and becomes ``_NO_SCORE``."""
    is_self_match = products == -math.inf
    scores = (
        np.where(is_self_match, 0, products)
        .clip(-_LARGEST_SCORE, _LARGEST_SCORE)
        .astype(np.int64)
    )
    return np.where(is_self_match, _NO_SCORE, scores)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores, best first, without a full sort. Lower indices win ties."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    selected = np.nonzero(
        is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )[1].reshape(-1, k)
    order = np.argsort(
        ~np.take_along_axis(scores, selected, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(selected, order, axis=1)


def _to_exact_matrices(*operands: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert both operands to matrices of equal width, using the fastest dtype that multiplies them exactly."""
    lengths = [pc.list_value_length(operand).to_numpy() for operand in operands]
    width = max(int(length.max(initial=0)) for length in lengths)
    matrices = [np.zeros((len(operand), width), np.int64) for operand in operands]
    for matrix, operand, length in zip(matrices, operands, lengths):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(operand).to_numpy()
    score_bound = width * math.prod(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]
