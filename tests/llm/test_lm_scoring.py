"""Tests for unigram scores, trained scores against a dense reference, and partition-independent training."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from halfstar.frames import select_columns
from halfstar.llm.lm_scoring import LanguageModel, train_language_model
from halfstar.llm.lm_training import schedule_rounds
from halfstar.llm.log_bilinear import (
    LogBilinear,
    NetworkConfig,
    NoiseContrastiveTrainer,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, words_of
from tests.task_loads import watched_tasks

# Use fewer leaves than the synthetic vocabulary has words, and lanes small enough to need several training rounds.
SMALL_NETWORK = NetworkConfig(branching=(4, 2, 4), lane_tokens=6000)


def generate_random_walk(seed, n_words=150):
    """Generate a synthetic word sequence in which each word has only two possible successors."""
    rng, words = random.Random(seed), [seed % 40]
    for _ in range(n_words):
        words.append((7 * words[-1] + rng.choice([1, 2])) % 40)
    return [f"w{word}" for word in words]


TRAINING_ROWS = [
    (seed, " ".join(generate_random_walk(seed))) for seed in range(300)
] + [(None, None)]
HELD_OUT_ROWS = [
    (seed, " ".join(generate_random_walk(seed))) for seed in range(1000, 1010)
]


@pytest.fixture(scope="module")
def trained(spark):
    return train_language_model(
        table(spark, TRAINING_ROWS).coalesce(1), SMALL_NETWORK, head_size=10
    )


def mean_gain_over_baseline(spark, model):
    rows = model.score(table(spark, HELD_OUT_ROWS)).collect()
    return sum(row.score - row.base_score for row in rows) / sum(
        row.n_tokens for row in rows
    )


@pytest.mark.parametrize(
    "training", [[*EDGE_CASE_TEXTS, (1, "one two")], []], ids=["odd rows", "no rows"]
)
def test_untrained_network_matches_unigram_model(spark, training):
    ids, texts = zip(
        *EDGE_CASE_TEXTS, (2, "two unseen words"), (3, generate_text(80, 3))
    )
    scores = plain.unigram_scores([text for _, text in training], texts)
    expected = sorted(
        (doc_id or 0, *doc_scores) for doc_id, doc_scores in zip(ids, scores)
    )

    model = train_language_model(
        table(spark, training), NetworkConfig(epochs=0), head_size=100
    )
    actual = sorted(
        model.score(table(spark, list(zip(ids, texts)))).fillna(0).collect()
    )
    np.testing.assert_allclose(
        [(*row[:3], model.n_tokens, row.base_score) for row in actual],
        expected,
        rtol=1e-10,
    )
    np.testing.assert_allclose(
        [row.score for row in actual], [row.base_score for row in actual], rtol=1e-5
    )
    assert model.score(table(spark, [])).isEmpty()


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text_below(spark):
    model = train_language_model(table(spark, TRAINING_ROWS), NetworkConfig(epochs=2))
    words = generate_random_walk(1000)
    texts = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(1).sample(words, len(words)))),
    ]
    natural, shuffled = sorted(model.score(table(spark, texts)).collect())
    assert natural.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < natural.base_score < 2 * natural.score < 0


def test_model_quality_is_independent_of_partition_count(spark, trained):
    repartitioned_model = train_language_model(
        table(spark, TRAINING_ROWS).repartition(64), SMALL_NETWORK
    )
    expected_gain = mean_gain_over_baseline(spark, trained)
    assert expected_gain > 0.3 and mean_gain_over_baseline(
        spark, repartitioned_model
    ) == pytest.approx(expected_gain, rel=0.01)


def test_schedule_uses_each_lane_once_and_round_count_grows_with_corpus_size():
    assert [lane for batch in schedule_rounds(range(1000)) for lane in batch] == list(
        range(1000)
    )
    assert [
        len(list(schedule_rounds(range(n_lanes)))) for n_lanes in (1, 10, 1000, 10**7)
    ] == [1, 7, 18, 41]


def test_trained_scores_match_normalised_dense_reference(
    spark, trained, tmp_path, no_broadcasts
):
    counts = dict(trained.counts.rows.collect())
    mass = trained.counts.mass
    network = LogBilinear(mass, SMALL_NETWORK, trained.weights)
    token_to_leaf = dict(
        zip(
            [*counts, "unseen"],
            trained.counts.leaves.of_tokens(pa.array([*counts, "unseen"])).tolist(),
        )
    )

    def token_probabilities(context):
        leaf_mass = (
            plain.leaf_probabilities(
                network, mass, [token_to_leaf[token] for token in context]
            )
            * mass.sum()
        )
        weights = {
            token: leaf_mass[token_to_leaf[token]]
            * (n + 1)
            / mass[token_to_leaf[token]]
            for token, n in counts.items()
        }
        return {
            token: weight / (mass.sum() + 1)
            for token, weight in (weights | {"unseen": 1}).items()
        }

    def reference_score(text):
        tokens = ["", "", *words_of(text), ""]
        return sum(
            math.log10(token_probabilities([b, a])[token])
            for a, b, token in zip(tokens, tokens[1:], tokens[2:])
        )

    assert len(counts) > SMALL_NETWORK.n_leaves
    assert sum(token_probabilities(["w3", "unseen"]).values()) == pytest.approx(1)
    texts = [(1, None), (2, "w1 unseen w8 w9"), *HELD_OUT_ROWS[:2]]
    trained.save(f"{tmp_path}/model")
    for model in (trained, LanguageModel.load(spark, f"{tmp_path}/model")):
        actual = [
            row.score for row in sorted(model.score(table(spark, texts)).collect())
        ]
        assert actual == pytest.approx(
            [reference_score(text) for _, text in texts], rel=1e-5
        )


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    config = NetworkConfig(branching=(2, 3, 2), dimensions=3)
    mass = rng.integers(1, 9, config.n_leaves)
    weights = rng.normal(0, 0.4, LogBilinear(mass, config).weights.shape)
    contexts = rng.integers(12, size=(20, 2))
    leaves = np.sort(rng.integers(12, size=20))
    k = config.noise_samples

    def objective(weights):
        model = LogBilinear(mass, config, weights)
        total = 0
        for predicted, leaf in zip(model.embed(contexts) @ model.matrices, leaves):
            for outputs, priors in zip(model.outputs, model.priors):
                node, branch = divmod(
                    leaf * priors.size // config.n_leaves, priors.shape[1]
                )
                odds = np.exp(outputs[node] @ predicted)
                total += np.log(odds / (odds + k))[branch] + k * priors[node] @ np.log(
                    k / (odds + k)
                )
        return total

    analytic_grad = np.zeros_like(weights)
    for rows, gradient in LogBilinear(mass, config, weights).gradient(
        contexts, leaves, lambda priors, _: k * priors
    ):
        analytic_grad[rows] += gradient
    steps = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numeric_grad = [
        (objective(weights + step) - objective(weights - step)) / 2e-6 for step in steps
    ]
    np.testing.assert_allclose(analytic_grad.ravel(), numeric_grad, atol=1e-6)


def test_probabilities_sum_to_one_after_training():
    rng = np.random.default_rng(1)
    mass = rng.integers(1, 50, SMALL_NETWORK.n_leaves)
    tokens = rng.integers(SMALL_NETWORK.n_leaves, size=2000)
    model = LogBilinear(mass, SMALL_NETWORK)
    NoiseContrastiveTrainer(model).learn(
        np.column_stack([tokens, np.roll(tokens, 1)]), tokens
    )
    for context in ([3, 4], [31, 31]):
        log_lifts = model.log_lifts(
            np.tile(context, (SMALL_NETWORK.n_leaves, 1)),
            np.arange(SMALL_NETWORK.n_leaves),
        )
        assert np.exp(log_lifts) @ mass / mass.sum() == pytest.approx(1, abs=1e-5)


def test_hot_token_outside_vocabulary_head_does_not_skew_tasks(
    spark, trained, no_broadcasts
):
    docs = select_columns(
        spark.range(20_000), doc_id="id", text="concat('everywhere a', id, ' b', id)"
    )
    with watched_tasks(spark) as task_metrics:
        assert trained.score(docs).filter("n_known = 1").count() == 20_000
    assert task_metrics.worst_skew(min_rows=10_000) < 3
