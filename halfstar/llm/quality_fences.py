"""Outlier threshold statistics per language and script, fitted on a corpus and stored as two small tables.

A text's *peer group* is all distinct texts with the same language and script, regardless of length. A metric's
``centre`` is its median over the group. Short texts have higher variance, so each absolute deviation is divided by a
length-dependent *noise factor*, and ``spread`` is the median of these normalised deviations. To support small groups,
estimates are shrunk towards those of the script: the script's centre counts as one extra text, and its spread as
``PRIOR_TEXT_COUNT`` extra texts. The script's spread is shrunk towards a prior in the same way.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.llm.joins import look_up
from halfstar.llm.steps import Table, load_tables, save_tables, materialise

PRIOR_TEXT_COUNT = 20
# Text length, in characters, at which sampling noise affects a metric about as much as topic and style do.
NOISE_REFERENCE_CHARS = 5000

NOISE_FACTOR = f"round(sqrt(1 + {NOISE_REFERENCE_CHARS} / greatest(word_chars, 1)), 1)"
_PEER_GROUP_KEY = "struct(lang, script)"


@dataclass(frozen=True)
class Fences:
    """Outlier threshold statistics: a map from metric name to centre and spread, per peer group and per script."""

    of_peers: Table
    of_scripts: Table

    @classmethod
    def fit(cls, metrics_df: DataFrame, priors: dict[str, str]) -> "Fences":
        """Fit the statistics on per-text metrics, counting duplicate texts once.

        ``priors`` maps each metric to a SQL expression for its prior spread, which may reference ``centre``. Values
        are rounded to three decimals and pre-aggregated into counts, so exact medians can be computed without
        shuffling all of a group's rows to one task.
        """
        distinct_df = select_columns(
            metrics_df,
            "digest",
            *priors,
            peers=_PEER_GROUP_KEY,
            script="script",
            noise=NOISE_FACTOR,
        ).distinct()
        keys = ["peers", "script", "measure"]
        values_df = distinct_df.unpivot(
            ["peers", "script", "noise"], list(priors), "measure", "value"
        )
        counts_df = materialise(
            aggregate_by(
                with_columns(values_df, value="round(value, 3)"),
                *keys,
                "noise",
                "value",
                n="count(*)",
            )
        ).rows
        median_expr = "percentile(value, 0.5, n)"
        script_centres = materialise(
            aggregate_by(counts_df, "script", "measure", centre=median_expr)
        )
        centre_priors_df = (
            counts_df.select(keys)
            .distinct()
            .join(script_centres.lookup, ["script", "measure"])
        )
        group_centres = materialise(
            aggregate_by(
                stack(
                    [counts_df, with_columns(centre_priors_df, value="centre", n="1L")]
                ),
                *keys,
                centre=median_expr,
            )
        )
        deviations_df = with_columns(
            counts_df.join(group_centres.lookup, keys),
            value="round(abs(value - centre) / noise, 4)",
        )

        def compute_spreads(*group_cols: str) -> DataFrame:
            return aggregate_by(deviations_df, *group_cols, own=median_expr, n="sum(n)")

        shrinkage_expr = (
            f"(n * own + {PRIOR_TEXT_COUNT} * prior) / (n + {PRIOR_TEXT_COUNT})"
        )
        prior_expr = " ".join(
            [
                "CASE measure",
                *(f"WHEN '{name}' THEN {sql}" for name, sql in priors.items()),
                "END",
            ]
        )
        script_stats = with_columns(
            compute_spreads("script", "measure").join(
                script_centres.lookup, ["script", "measure"]
            ),
            prior=prior_expr,
        )
        script_stats = materialise(
            select_columns(
                script_stats, "script", "measure", "centre", spread=shrinkage_expr
            )
        )
        spread_priors_df = select_columns(
            script_stats.lookup, "script", "measure", prior="spread"
        )
        group_stats_df = with_columns(
            compute_spreads(*keys, "centre").join(
                spread_priors_df, ["script", "measure"]
            ),
            spread=shrinkage_expr,
        )
        stats_map_expr = "map_from_entries(collect_list((measure, (centre, spread))))"
        return cls(
            materialise(aggregate_by(group_stats_df, "peers", of_peers=stats_map_expr)),
            materialise(
                aggregate_by(script_stats.rows, "script", of_script=stats_map_expr)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Fences":
        """Load statistics written by ``save``."""
        return cls(**load_tables(spark, path))

    def save(self, path: str) -> None:
        """Write both tables to a new directory."""
        save_tables(path, **vars(self))

    def attach(self, metrics_df: DataFrame) -> DataFrame:
        """Add a ``fences`` column. Unseen languages fall back to their script's statistics; unseen scripts get null."""
        joined_df = look_up(
            look_up(
                with_columns(metrics_df, peers=_PEER_GROUP_KEY), self.of_peers, "peers"
            ),
            self.of_scripts,
            "script",
        )
        return select_columns(
            joined_df, *metrics_df.columns, fences="coalesce(of_peers, of_script)"
        )
