"""Quality filtering based on tokeniser fertility (Rust, Pfeiffer, Vulic, Ruder and Gurevych 2021).

Public vocabularies were trained on ordinary prose. Low-quality text splits into more tokens than prose in the same
language, triggers byte fallback, or has low token entropy. A document is rejected if

* it fails the base rules: too few words, or too many words in repeated 5-grams;
* a metric, averaged over the vocabularies, is outside the fixed bounds for its script; or
* under every vocabulary, a metric is beyond the outlier threshold for its language and script (``quality_fences``).

Thresholds are fitted on the input documents unless pre-fitted ones are supplied. With pre-fitted thresholds, each
document's result is independent of the other documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns
from halfstar.llm.quality_fences import NOISE_FACTOR, Fences
from halfstar.llm.quality_measures import (
    COUNT_SCHEMA,
    FERTILITY_METRICS,
    MetricCalculator,
)
from halfstar.llm.steps import (
    DOCUMENT_KEY,
    annotate,
    beside,
    select_keyed_texts,
    materialise,
    unpack_doc_struct,
)
from halfstar.llm.vocabularies import Vocabulary


class MetricBounds(NamedTuple):
    """The minimum and maximum acceptable value of each metric."""

    chars_per_token: tuple[float, float]
    fallback_share: tuple[float, float]
    entropy: tuple[float, float] = (2.5, 16.0)


class _OutlierRule(NamedTuple):
    """A one-sided outlier test for a metric.

    ``side`` is -1 to reject low values and 1 to reject high values. ``margin`` is the minimum distance between the
    threshold and the peer group's median, however small the group's spread is.
    """

    measure: str
    side: int
    margin: str


# Loose bounds that prose in each script satisfies, even with a vocabulary trained on English.
SCRIPT_BOUNDS = {
    "Latin": MetricBounds(chars_per_token=(1.3, 9.0), fallback_share=(0.0, 0.35)),
    "Cyrillic": MetricBounds(chars_per_token=(0.9, 9.0), fallback_share=(0.0, 0.5)),
    "Other": MetricBounds(chars_per_token=(0.25, 9.0), fallback_share=(0.0, 1.0)),
}
_OUTLIER_RULES = {
    "chars_per_token": _OutlierRule(
        "chars_per_token", side=-1, margin="0.07D * {centre}"
    ),
    "fallback_share": _OutlierRule("fallback_share", side=1, margin="0.1D"),
    "entropy": _OutlierRule("entropy_gap", side=1, margin="0.15D"),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings.

    ``vocabularies`` is keyed by output column prefix. Scripts missing from ``bands`` use the bounds for "Other".
    Outlier thresholds are ``fence_width`` median absolute deviations (MADs) from the median; seven MADs are about
    4.7 standard deviations.
    """

    vocabularies: Mapping[str, Vocabulary]
    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Mapping[str, MetricBounds] = field(default_factory=SCRIPT_BOUNDS.copy)
    fence_width: float = 7.0


def fit_outlier_thresholds(docs: DataFrame, rules: QualityRules) -> Fences:
    """Return the thresholds that ``evaluate_quality`` would fit on these documents. Empty input gives empty tables."""
    return _compute_thresholds(_compute_metrics(docs, rules), rules)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules, thresholds: Fences | None = None
) -> DataFrame:
    """Return ``doc_id, digest, lang``, the quality metrics, ``base_failed``, ``reason`` and ``kept`` for each row.

    ``reason`` names the first rule that rejects the row, and is null if the row is kept. Null or empty texts have no
    words and fail the base rules. Long texts are not truncated and use tens of bytes of memory per token. A null
    language forms its own group, and IDs do not affect the result. Duplicate rows get the same result, and limits are
    inclusive. Other columns are ignored; empty input gives empty output.
    """
    metrics_df = _compute_metrics(docs, rules)
    cases = " ".join(
        f"WHEN {_is_out_of_bounds(name, rules)} OR {_is_outlier(name, rules)} THEN '{name}'"
        for name in _OUTLIER_RULES
    )
    with_thresholds_df = (thresholds or _compute_thresholds(metrics_df, rules)).attach(
        metrics_df
    )
    evaluated_df = select_columns(
        with_thresholds_df,
        *metrics_df.columns,
        reason=f"CASE WHEN base_failed THEN 'base' {cases} END",
    )
    return with_columns(evaluated_df, kept="reason IS NULL")


def filter_quality(
    docs: DataFrame, rules: QualityRules, thresholds: Fences | None = None
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    rejected_df = (
        evaluate_quality(docs, rules, thresholds)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY, "lang")
        .distinct()
    )
    return unpack_doc_struct(
        beside(docs, materialise(rejected_df).lookup, "lang").filter("digest IS NULL")
    )


def _compute_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    encoders = {
        name: vocabulary.shared_encoder(docs.sparkSession)
        for name, vocabulary in rules.vocabularies.items()
    }
    columns = [
        f"{name}_{metric} double" for name in encoders for metric in FERTILITY_METRICS
    ]
    schema = ", ".join([COUNT_SCHEMA, *columns])
    metrics_df = annotate(
        select_keyed_texts(docs, "lang"),
        lambda: MetricCalculator(encoders).measure,
        schema,
        "text",
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return with_columns(
        materialise(metrics_df.drop("text")).rows, base_failed=base_failed
    )


def _compute_thresholds(metrics_df: DataFrame, rules: QualityRules) -> Fences:
    """Fit outlier thresholds. The priors alone place the threshold for a very long text at the rule's margin."""
    priors = {
        f"{name}_{metric}": f"{margin.format(centre='centre')} / {rules.fence_width}"
        for name in rules.vocabularies
        for metric, _, margin in _OUTLIER_RULES.values()
    }
    return Fences.fit(metrics_df.filter("NOT base_failed"), priors)


def _is_out_of_bounds(metric: str, rules: QualityRules) -> str:
    """Build a SQL predicate that is true if the metric's mean over the vocabularies is outside the script's bounds."""
    limits = {
        script: "array({}D, {}D)".format(*getattr(bounds, metric))
        for script, bounds in rules.bands.items()
    }
    cases = " ".join(
        f"WHEN '{script}' THEN {limit}" for script, limit in limits.items()
    )
    bounds = f"(CASE script {cases} ELSE {limits['Other']} END)"
    mean = f"({' + '.join(f'{name}_{metric}' for name in rules.vocabularies)}) / {len(rules.vocabularies)}"
    return f"{mean} NOT BETWEEN {bounds}[0] AND {bounds}[1]"


def _is_outlier(rule_name: str, rules: QualityRules) -> str:
    """Build a SQL predicate that is true if the rule's metric is beyond the row's threshold under every vocabulary."""
    metric, side, margin = _OUTLIER_RULES[rule_name]
    conditions = []
    for column in (f"{name}_{metric}" for name in rules.vocabularies):
        centre = f"fences['{column}'].centre"
        width = f"{rules.fence_width} * fences['{column}'].spread * {NOISE_FACTOR}"
        conditions.append(
            f"{side} * ({column} - {centre}) > greatest({width}, {margin.format(centre=centre)})"
        )
    return " AND ".join(conditions)
