"""Data-parallel training of one model on a whole corpus, in synchronised rounds (local SGD; Stich 2019).

Texts are split into short token sequences, which are hash-partitioned into equally sized shards called *lanes*. In a
round, each lane trains a model replica on its own sequences, starting from the shared weights and optimiser state; the
updates are then merged. The first round has one lane and later rounds have progressively more, so the number of rounds
is logarithmic in the corpus size and a larger corpus always yields more steps. Lane assignment depends only on the
texts, so the input partitioning does not affect the model.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.frames import with_columns, select_columns
from halfstar.llm.arrays import (
    sizes_to_offsets,
    from_raw_bytes,
    ranges,
    to_raw_bytes,
    rebatch_by_key,
)
from halfstar.llm.lm_tokens import Leaves, build_training_examples, tokenise
from halfstar.llm.log_bilinear import (
    LogBilinear,
    NetworkConfig,
    NoiseContrastiveTrainer,
)
from halfstar.llm.steps import Columns, take_document_keys, map_slices, materialise

SEQUENCE_LENGTH = 64
# The number of lanes in a round, as a fraction of the total in all previous rounds.
ROUND_GROWTH = 0.5
REPLICAS_PER_TASK = 32
N_BLOCKS = 256

_SUMS_SCHEMA = "block long, sums binary"


class _TrainingState(NamedTuple):
    """State carried between rounds. ``n_tokens`` counts tokens trained on sequentially, i.e. one lane per round."""

    weights: np.ndarray
    squares: np.ndarray
    n_tokens: int


def train_weights(
    texts_df: DataFrame, n_tokens: int, leaves: Leaves, mass: np.ndarray
) -> np.ndarray:
    """Train the network and return its weights. Each epoch is one pass over all ``n_tokens`` of the keyed texts."""
    network = leaves.network
    initial_trainer = NoiseContrastiveTrainer(LogBilinear(mass, network))
    state = _TrainingState(initial_trainer.model.weights, initial_trainer.squares, 0)
    n_lanes = math.ceil(n_tokens / network.lane_tokens)
    sequences_df = map_slices(
        texts_df,
        lambda: partial(_split_into_sequences, leaves=leaves),
        "doc_id long, digest long, run long, ids binary",
    )
    for epoch in range(network.epochs if n_lanes else 0):
        epoch_df = select_columns(
            sequences_df,
            "ids",
            ticket=f"xxhash64({network.seed}, {epoch}, doc_id, digest, run)",
        )
        lanes = range(epoch * n_lanes, (epoch + 1) * n_lanes)
        # Sort each file by lane so that a round reads only the pages it needs.
        epoch_df = materialise(
            with_columns(
                epoch_df, lane=f"{lanes.start} + pmod(ticket, {n_lanes})"
            ).sortWithinPartitions("lane")
        ).rows
        for round_lanes in schedule_rounds(lanes):
            state = _train_round(
                epoch_df, round_lanes, state, mass, network, n_tokens // n_lanes
            )
    return state.weights


def schedule_rounds(lanes: range) -> Iterator[range]:
    """Yield the range of lanes to train in each round."""
    while lanes:
        round_size = max(1, math.floor(ROUND_GROWTH * lanes.start))
        yield lanes[:round_size]
        lanes = lanes[round_size:]


def _split_into_sequences(batch: pa.RecordBatch, leaves: Leaves) -> Columns:
    """Split texts into sequences. Each includes its first token's context, so no training example is lost."""
    leaf_ids, offsets = leaves.padded(tokenise(batch["text"]))
    context_size = leaves.network.context
    n_sequences = -((context_size - np.diff(offsets)) // SEQUENCE_LENGTH)
    doc_indices = np.repeat(np.arange(len(n_sequences)), n_sequences)
    sequence_numbers = ranges(0, n_sequences)
    starts = offsets[doc_indices] + SEQUENCE_LENGTH * sequence_numbers
    sizes = np.minimum(
        SEQUENCE_LENGTH + context_size, offsets[doc_indices + 1] - starts
    )
    sequences = from_raw_bytes(leaf_ids[ranges(starts, sizes)], sizes_to_offsets(sizes))
    return {
        **take_document_keys(batch, doc_indices),
        "run": sequence_numbers,
        "ids": sequences,
    }


def _train_round(
    sequences_df: DataFrame,
    lanes: range,
    state: _TrainingState,
    mass: np.ndarray,
    network: NetworkConfig,
    lane_tokens: int,
) -> _TrainingState:
    """Train one round. Executors sum the updates block by block, so the driver collects only one model-sized array."""
    sc = sequences_df.sparkSession.sparkContext
    broadcast_state = sc.broadcast((tuple(state), mass))
    n_tasks = min(
        len(lanes),
        max(sc.defaultParallelism, math.ceil(len(lanes) / REPLICAS_PER_TASK)),
    )
    round_df = sequences_df.filter(f"lane BETWEEN {lanes[0]} AND {lanes[-1]}")
    partitioned_df = round_df.repartitionById(
        n_tasks, expr(f"int(lane % {n_tasks})")
    ).sortWithinPartitions("lane", "ticket")

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_state = _TrainingState(*broadcast_state.value[0])
        leaf_mass = broadcast_state.value[1]
        update_sums = _zero_updates(initial_state)
        for batch in rebatch_by_key(batches, "lane"):
            for lane_id in np.unique(batch["lane"].to_numpy()).tolist():
                sequences = batch["ids"].filter(batch["lane"].to_numpy() == lane_id)
                update_sums += _train_replica(
                    sequences, lane_id, initial_state, leaf_mass, network
                )
        yield pa.record_batch(
            {
                "block": range(N_BLOCKS),
                "sums": list(map(bytes, np.array_split(update_sums, N_BLOCKS))),
            }
        )

    blocks = (
        partitioned_df.mapInArrow(train_partition, _SUMS_SCHEMA)
        .groupBy("block")
        .applyInArrow(_sum_blocks, _SUMS_SCHEMA)
        .toArrow()
    )
    broadcast_state.destroy()
    update_sums = np.frombuffer(
        b"".join(blocks.sort_by("block")["sums"].to_pylist()) or _zero_updates(state),
        "<f4",
    )
    return _merge_updates(
        state, update_sums.reshape(len(state.weights), -1), len(lanes), lane_tokens
    )


def _zero_updates(state: _TrainingState) -> np.ndarray:
    return np.zeros((len(state.weights), state.weights.shape[1] + 1), "<f4")


def _train_replica(
    sequences: pa.Array,
    lane_id: int,
    state: _TrainingState,
    mass: np.ndarray,
    network: NetworkConfig,
) -> np.ndarray:
    """Train a model replica on one lane and return its weighted update.

    Each row is the weight delta scaled by that row's sum of squared gradients in this lane, followed by the sum itself.
    """
    trainer = NoiseContrastiveTrainer(
        LogBilinear(mass, network, state.weights),
        state.squares,
        state.n_tokens,
        lane_id,
    )
    data, offsets = to_raw_bytes(sequences)
    trainer.learn(
        *build_training_examples(
            data.view(network.leaf_type),
            offsets // network.leaf_type.itemsize,
            network.context,
        )
    )
    squared_grads = (trainer.squares - state.squares).astype(np.float32)[:, None]
    return np.hstack(
        [(trainer.model.weights - state.weights) * squared_grads, squared_grads]
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += (
            to_raw_bytes(batch["sums"])[0]
            .view("<f4")
            .reshape(len(batch), -1)
            .sum(axis=0, dtype=np.float64)
        )
    yield pa.record_batch(
        {"block": batch["block"][:1], "sums": [total.astype("<f4").tobytes()]}
    )


def _merge_updates(
    state: _TrainingState, update_sums: np.ndarray, n_lanes: int, lane_tokens: int
) -> _TrainingState:
    """Average the updates, weighted by squared gradients so that a token seen in only one lane keeps its full update."""
    weighted_deltas = update_sums[:, :-1]
    squared_grads = update_sums[:, -1:]
    mean_deltas = np.divide(
        weighted_deltas,
        squared_grads,
        out=np.zeros_like(weighted_deltas),
        where=squared_grads > 0,
    )
    return _TrainingState(
        state.weights + mean_deltas,
        state.squares + squared_grads[:, 0] / n_lanes,
        state.n_tokens + lane_tokens,
    )
