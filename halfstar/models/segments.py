"""User segmentation by k-means clustering of genre profiles.

The number of genre labels is unbounded, so profiles and centroids are stored in long format, with a row per genre.
MLlib computes the initial clustering on fixed-size vectors, in which the rarest genres are hashed into shared slots.
Lloyd iterations on the exact tables then run until reassigning users to their nearest centroid barely lowers the cost.
"""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from halfstar.frames import (
    with_columns,
    measure,
    select_columns,
    create_small_df,
    aggregate_by,
)
from halfstar.functions.genres import single_genres
from halfstar.functions.numeric import array_literal, double
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.sampling import SEED
from halfstar.session import changed_settings, map_concurrently
from halfstar.sources.workspace import (
    materialize_bucketed_with_metrics,
    materialize,
    stored_with,
)

N_SEGMENTS = 8
N_STARTS = 4
USERS_PER_TASK = 200_000
OWN_SLOTS, SHARED_SLOTS = 40, 8
# Stop iterating once reassignment would reduce the cost by at most this fraction.
TOLERANCE = 0.001

_BUCKETED_SCAN_CONF = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


class Segments(NamedTuple):
    """Each user's ``n_movies, segment, distance``, and each segment's ``n_users`` and ``weight`` per ``genre``."""

    members: DataFrame
    centres: DataFrame


def build_genre_profiles(ratings: DataFrame, genre_lookup: Lookup) -> DataFrame:
    """Return a ``weight`` per user and single genre: the distinct movie count, L2-normalised per user.

    ``n_movies`` counts the user's movies that have a genre. Users with no such movies are excluded.
    """
    user_movies = with_columns(
        attach(ratings.select("user_id", "movie_id").distinct(), genre_lookup),
        own=single_genres("genres"),
    )
    # Emit an extra null-genre row per movie so that the same aggregation also counts the user's movies.
    exploded = select_columns(
        user_movies.filter("size(own) > 0"),
        "user_id",
        genre="explode(array_append(own, string(NULL)))",
    )
    normalised = select_columns(
        aggregate_by(exploded, "user_id", "genre", n="count(*)"),
        "user_id",
        "genre",
        n_movies="max(n) OVER (PARTITION BY user_id)",
        weight="n / sqrt(sum(IF(genre IS NULL, 0, pow(n, 2))) OVER (PARTITION BY user_id))",
    )
    return materialize(normalised.filter("genre IS NOT NULL"))


def find_segments(
    profiles: DataFrame, n_segments: int = N_SEGMENTS, seed: int = SEED
) -> Segments:
    """Cluster materialized profiles into segments numbered from 1, largest first.

    Fewer than ``n_segments`` are returned only if there are too few distinct profiles. A centroid is the mean profile
    of its users, and ``distance`` is the squared Euclidean distance to it.
    """
    if profiles.isEmpty():
        empty_df = with_columns(profiles, segment="1", n_users="0L", distance="0D")
        members = empty_df.select("user_id", "n_movies", "segment", "distance")
        return Segments(
            members, empty_df.select("segment", "n_users", "genre", "weight")
        )
    clusters = _start(profiles, n_segments, seed)
    while True:
        distances, centroids = _compute_centroid_distances(profiles, clusters)
        assignments = with_columns(
            distances, distance="distances[segment - 1]", least="array_min(distances)"
        )
        assignments, cost = stored_with(
            assignments, own="avg(distance)", nearest="avg(least)"
        )
        if cost["own"] - cost["nearest"] <= TOLERANCE * cost["own"] + 1e-12:
            return Segments(
                assignments.select("user_id", "n_movies", "segment", "distance"),
                centroids,
            )
        clusters = select_columns(
            assignments, "user_id", cluster="int(array_position(distances, least))"
        )


def _start(profiles: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Return each user's initial ``cluster``, taken from the lowest-cost of several k-means|| runs."""
    top_genres = (
        aggregate_by(profiles, "genre", n="count(*)")
        .orderBy(desc("n"), "genre")
        .take(OWN_SLOTS)
    )
    genre_slots = create_small_df(
        profiles.sparkSession,
        enumerate(row.genre for row in top_genres),
        "slot int, genre string",
    )
    hashed_slot_sql = f"{OWN_SLOTS} + pmod(hash(genre), {SHARED_SLOTS})"
    with_slots = with_columns(
        profiles.join(broadcast(genre_slots), "genre", "left"),
        slot=f"coalesce(slot, {hashed_slot_sql})",
    )
    weights_sql = array_literal(
        f"sum(IF(slot = {slot}, weight, 0))" for slot in range(OWN_SLOTS + SHARED_SLOTS)
    )
    vectors = aggregate_by(
        with_slots, "user_id", weights=weights_sql
    ).sortWithinPartitions("user_id")
    vectors, metrics = stored_with(
        vectors, n="count(*)", are_alike="min(weights) = max(weights)"
    )
    if metrics["are_alike"] or n_segments == 1:
        return select_columns(vectors, "user_id", cluster="0")
    features = array_to_vector(col("weights")).alias("features")
    estimators = [
        KMeans(k=n_segments, seed=N_STARTS * seed + run, predictionCol="cluster")
        for run in range(N_STARTS)
    ]
    if metrics["n"] <= USERS_PER_TASK:
        models = map_concurrently(
            profiles.sparkSession,
            lambda estimator: estimator.fit(vectors.select(features)),
            estimators,
        )
    else:
        # The vectors are mostly zeros and tiny on disk, but each run caches them in full. So partition them by
        # row count rather than by size, and fit the models sequentially.
        n_tasks = max(
            math.ceil(metrics["n"] / USERS_PER_TASK),
            profiles.sparkSession.sparkContext.defaultParallelism,
        )
        bucketed = materialize_bucketed_with_metrics(
            vectors.repartition(n_tasks, "user_id"), n_tasks, "user_id"
        ).rows
        with changed_settings(profiles.sparkSession, _BUCKETED_SCAN_CONF):
            models = [
                estimator.fit(bucketed.sortWithinPartitions("user_id").select(features))
                for estimator in estimators
            ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return materialize(
        best_model.transform(vectors.select("user_id", features)).drop("features")
    )


def _compute_centroid_distances(
    profiles: DataFrame, clusters: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each user's ``segment`` and squared ``distances`` to every centroid, along with the centroids."""
    cluster_sizes = (
        aggregate_by(clusters, "cluster", n="count(*)")
        .orderBy(desc("n"), "cluster")
        .collect()
    )
    segment_sql = f"int(array_position({array_literal(row.cluster for row in cluster_sizes)}, cluster))"
    assigned_profiles = with_columns(
        profiles.join(clusters, "user_id"), segment=segment_sql
    )
    means_sql = array_literal(
        f"sum(IF(cluster = {row.cluster}, weight, 0)) / {row.n}"
        for row in cluster_sizes
    )
    centroid_lookup = Lookup.of_query(
        aggregate_by(assigned_profiles, "genre", centre=means_sql), "genre"
    )
    squared_norms_sql = array_literal(
        f"sum(pow(centre[{index}], 2))" for index in range(len(cluster_sizes))
    )
    distances_sql = array_literal(
        f"greatest(1 + {double(squared_norm)} - 2 * sum(weight * centre[{index}]), 0)"
        for index, squared_norm in enumerate(
            measure(centroid_lookup.rows, squares=squared_norms_sql).squares
        )
    )
    centroids = select_columns(
        centroid_lookup.rows.selectExpr(
            "genre", "posexplode(centre) AS (index, weight)"
        ),
        segment="index + 1",
        n_users=f"{array_literal(f'{row.n}L' for row in cluster_sizes)}[index]",
        genre="genre",
        weight="weight",
    )
    joined = attach(assigned_profiles, centroid_lookup.skewed_like(profiles))
    return (
        aggregate_by(joined, "user_id", "n_movies", "segment", distances=distances_sql),
        centroids,
    )
