"""Document scoring with a log-bilinear language model trained on the corpus itself.

Every training token is counted, used in training, and mapped to a leaf of the network (``lm_tokens``). Tokens that
share a leaf split its probability in proportion to their add-one smoothed counts. All unseen tokens form one extra
event, which keeps its add-one probability. For any context, the probabilities of the vocabulary and that event
therefore sum to one.

Only a bounded number of the most frequent tokens (the *head* of the count table) are broadcast. Counts for the
remaining tokens (the *tail*) are looked up with a join.
"""

import math
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import with_columns, select_columns, aggregate_by
from halfstar.llm.arrays import sizes_to_offsets, segment_sums
from halfstar.llm.joins import salted_join
from halfstar.llm.lm_tokens import Leaves, build_training_examples, tokenise
from halfstar.llm.lm_training import train_weights
from halfstar.llm.log_bilinear import LogBilinear, NetworkConfig
from halfstar.llm.steps import (
    Columns,
    collect_most_frequent,
    select_keyed_texts,
    map_slices,
    materialise,
)
from halfstar.sources import files

MAX_FREQUENT_TOKENS = 2**18

_PARTIAL_SCHEMA = """doc_id long, n_tokens long, n_known long, log_counts double, lift double,
    tail array<struct<token: string, lift: float>>"""


@dataclass(frozen=True)
class TokenCounts:
    """The ``token, n`` table, its most frequent rows (``head``), and each leaf's total add-one count (``mass``)."""

    rows: DataFrame
    n_distinct: int
    head: pa.Table
    leaves: Leaves
    mass: np.ndarray

    @classmethod
    def of(
        cls, counts_df: DataFrame, network: NetworkConfig, head_size: int
    ) -> "TokenCounts":
        """Summarise a materialised table of token counts."""
        top_tokens = collect_most_frequent(
            counts_df, "token", max(head_size, network.n_leaves)
        )
        count_cutoff = (
            top_tokens["n"][network.n_leaves].as_py()
            if len(top_tokens) > network.n_leaves
            else 0
        )
        leaves = Leaves.of(
            top_tokens.filter(pc.field("n") > count_cutoff)["token"].combine_chunks(),
            network,
        )
        compute_mass = partial(_compute_leaf_mass, leaves=leaves)
        partial_mass_df = map_slices(
            select_columns(counts_df, "n", text="token"),
            lambda: compute_mass,
            "leaf long, mass long, n_distinct long",
        )
        leaf_totals = aggregate_by(
            partial_mass_df, "leaf", mass="sum(mass)", n_distinct="sum(n_distinct)"
        ).toArrow()
        mass = np.zeros(network.n_leaves, np.int64)
        mass[leaf_totals["leaf"].to_numpy()] = leaf_totals["mass"].to_numpy()
        return cls(
            counts_df,
            int(leaf_totals["n_distinct"].to_numpy().sum()),
            top_tokens[:head_size],
            leaves,
            mass,
        )


@dataclass(frozen=True)
class LanguageModel:
    """The counts of all training tokens, and the weights of the trained network."""

    counts: TokenCounts
    weights: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts.mass.sum()) - self.counts.n_distinct

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, head_size: int = MAX_FREQUENT_TOKENS
    ) -> "LanguageModel":
        """Load a model written by ``save``."""
        saved_config = files.read_json(spark, f"{folder}/network.json")
        network = NetworkConfig(
            **saved_config | {"branching": tuple(saved_config["branching"])}
        )
        weights = np.frombuffer(
            files.read_bytes(spark, f"{folder}/weights"), "<f4"
        ).reshape(-1, network.dimensions)
        return cls(
            TokenCounts.of(spark.read.parquet(f"{folder}/counts"), network, head_size),
            weights,
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        spark = self.counts.rows.sparkSession
        self.counts.rows.write.parquet(f"{folder}/counts")
        files.write_bytes(
            spark, f"{folder}/weights", self.weights.astype("<f4").tobytes()
        )
        files.write_json(
            spark, f"{folder}/network.json", asdict(self.counts.leaves.network)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known`` and the text's log10 probability under two models for each row.

        ``base_score`` comes from the add-one unigram model and ``score`` from the network. A null or empty text is
        scored as just the end token. Very long texts are held in memory in full, using tens of bytes per token, and
        run through the network in batches. Rows are scored independently, regardless of their ids, so empty input
        returns no rows. Other columns are ignored.
        """
        counts, leaves = self.counts, self.counts.leaves
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (counts.head, counts.mass, self.weights)
        )
        texts_df = select_keyed_texts(docs).drop("digest")
        partial_scores_df = map_slices(
            texts_df,
            lambda: _Scorer(leaves, *broadcast_model.value).score,
            _PARTIAL_SCHEMA,
        )
        indexed_df = materialise(
            with_columns(partial_scores_df, row="monotonically_increasing_id()")
        ).rows
        tail_counts_df = salted_join(
            indexed_df.selectExpr("row", "inline(tail)"),
            counts.rows,
            "token",
            how="inner",
        )
        tail_aggs = {
            "tail_known": "count(*)",
            "tail_logs": "sum(log10(n + 1))",
            "tail_lift": "sum(lift)",
        }
        joined_df = indexed_df.join(
            materialise(aggregate_by(tail_counts_df, "row", **tail_aggs)).lookup,
            "row",
            "left",
        ).fillna(0, list(tail_aggs))
        base_score_expr = (
            f"log_counts + tail_logs - n_tokens * log10({counts.mass.sum() + 1})"
        )
        score_columns = {
            "n_known": "n_known + tail_known",
            "base_score": base_score_expr,
            "score": f"{base_score_expr} + lift + tail_lift",
        }
        return select_columns(joined_df, "doc_id", "n_tokens", **score_columns)


def train_language_model(
    docs: DataFrame,
    network: NetworkConfig = NetworkConfig(),
    head_size: int = MAX_FREQUENT_TOKENS,
) -> LanguageModel:
    """Train a model on every row of ``docs``, including duplicates.

    With empty input, every token is unseen and has probability 1. ``head_size`` limits how many token counts are
    collected and broadcast, and does not affect scores.
    """
    texts_df = select_keyed_texts(docs)
    partial_counts_df = map_slices(
        texts_df.select("text"), lambda: _count_tokens, "token string, n long"
    )
    counts = TokenCounts.of(
        materialise(aggregate_by(partial_counts_df, "token", n="sum(n)")).rows,
        network,
        head_size,
    )
    n_tokens = int(counts.mass.sum()) - counts.n_distinct
    return LanguageModel(
        counts, train_weights(texts_df, n_tokens, counts.leaves, counts.mass)
    )


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    tokens = tokenise(batch["text"])
    counts = np.bincount(tokens.ids)
    return {"token": tokens.vocabulary.filter(counts > 0), "n": counts[counts > 0]}


def _compute_leaf_mass(counts: pa.RecordBatch, leaves: Leaves) -> Columns:
    leaf_ids = leaves.of_tokens(counts["text"])
    unique_leaf_ids, n_distinct = np.unique(leaf_ids, return_counts=True)
    mass = np.bincount(leaf_ids, counts["n"].to_numpy() + 1)[unique_leaf_ids].astype(
        np.int64
    )
    return {"leaf": unique_leaf_ids, "mass": mass, "n_distinct": n_distinct}


class _Scorer:
    """A task-local copy of the model for scoring batches."""

    def __init__(
        self, leaves: Leaves, head: pa.Table, mass: np.ndarray, weights: np.ndarray
    ) -> None:
        self._leaves = leaves
        self._head = head["token"].combine_chunks()
        self._log_counts = np.log10(np.append(0, head["n"].to_numpy()) + 1)
        self._model = LogBilinear(mass, leaves.network, weights)

    def score(self, batch: pa.RecordBatch) -> Columns:
        """Return per-document sums over head tokens, and all other tokens as ``tail``.

        The task cannot tell whether a tail token was seen in training, so these are resolved later by a join.
        """
        tokens = tokenise(batch["text"])
        ranks = (
            pc.index_in(tokens.vocabulary, self._head).fill_null(-1).to_numpy() + 1
        )[tokens.ids]
        log_lifts = self._model.log_lifts(
            *build_training_examples(
                *self._leaves.padded(tokens), self._leaves.network.context
            )
        )
        log_lifts /= math.log(10)
        n_tail = segment_sums(ranks == 0, tokens.bounds)
        tail_arrays = [
            tokens.vocabulary.take(tokens.ids[ranks == 0]),
            log_lifts[ranks == 0].astype(np.float32),
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(tokens.bounds),
            "n_known": np.diff(tokens.bounds) - n_tail,
            "log_counts": segment_sums(self._log_counts[ranks], tokens.bounds),
            "lift": segment_sums(log_lifts * (ranks > 0), tokens.bounds),
            "tail": pa.ListArray.from_arrays(
                sizes_to_offsets(n_tail),
                pa.StructArray.from_arrays(tail_arrays, ["token", "lift"]),
            ),
        }
