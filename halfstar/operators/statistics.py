"""Counts, means, error bars and histograms of ratings.

Genre statistics start from ``movie_totals``: ratings are pre-aggregated by movie, so the catalogue is joined
and its genre strings are split once per movie instead of once per rating.
"""

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.functions.genres import genre_pieces, single_genres
from halfstar.functions.numeric import truncate_score, double, floor_power_of_two
from halfstar.operators.features import build_genre_lookup
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.quantiles import exact_quantiles
from halfstar.operators.ranking import with_global_row_number
from halfstar.sources.workspace import checkpoint_reliably

POPULAR_QUANTILE = 0.98
HISTOGRAM_BINS = 30
ERROR_BAR_COLUMNS = ("n_ratings", "mean_rating", "se", "low", "high")


def mean_by(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per group."""
    return aggregate_by(ratings, *keys, n_ratings="count(*)", mean_rating="avg(rating)")


def movie_totals(ratings: DataFrame, movies: DataFrame | None = None) -> DataFrame:
    """Return each rated movie's ``genres`` and partial aggregates. Without ``movies``, genres come from ``ratings``."""
    totals = aggregate_by(
        ratings,
        *(["movie_id", "genres"] if movies is None else ["movie_id"]),
        n="count(*)",
        total="sum(rating)",
        squares="sum(rating * rating)",
        lowest="min(rating)",
        highest="max(rating)",
    )
    return (
        totals
        if movies is None
        else totals.join(movies.select("movie_id", "genres"), "movie_id", "left")
    )


def error_bars(totals: DataFrame, key: str, **extra_aggs: str) -> DataFrame:
    """Roll up ``movie_totals`` by ``key`` into count, mean, standard error and the mean -/+ two standard errors."""
    # Force zero variance when all ratings are equal; subtracting two large sums would leave floating-point error.
    squared_deviations_expr = "IF(min(lowest) = max(highest), 0, greatest(sum(squares) - pow(sum(total), 2) / sum(n), 0))"
    stats_df = aggregate_by(
        totals,
        key,
        **extra_aggs,
        n_ratings="sum(n)",
        mean_rating="sum(total) / sum(n)",
        se=f"sqrt(try_divide({squared_deviations_expr}, sum(n) - 1) / sum(n))",
    )
    return with_columns(
        stats_df, low="mean_rating - 2 * se", high="mean_rating + 2 * se"
    )


def popular_compound_genres(
    totals: DataFrame, quantile: float = POPULAR_QUANTILE
) -> DataFrame:
    """Return the compound genres at or above a quantile of rating count, ranked by ascending mean rating."""
    genre_stats = checkpoint_reliably(error_bars(totals, "genres"))
    threshold = next(
        (
            result.value
            for result in exact_quantiles(genre_stats, "n_ratings", [quantile])
        ),
        None,
    )
    ranked_df = with_global_row_number(
        genre_stats.filter(f"n_ratings >= {double(threshold)}"),
        ["mean_rating", "genres"],
        "place",
    )
    return select_columns(
        ranked_df, "genres", "int(place) AS position", *ERROR_BAR_COLUMNS
    )


def mean_of_movie_means(totals: DataFrame) -> DataFrame:
    """Rank genre tokens in ascending order of the unweighted mean of their movies' mean ratings."""
    exploded_df = with_columns(totals, genre=f"explode({genre_pieces('genres')})")
    genre_stats = aggregate_by(
        exploded_df, "genre", n_entries="count(*)", mean_rating="avg(total / n)"
    )
    ranked_df = with_global_row_number(
        with_columns(genre_stats, score=truncate_score("mean_rating")),
        ["score", "genre"],
        "place",
    )
    return select_columns(
        ranked_df, "genre", "int(place) AS position", "n_entries", "mean_rating"
    )


def single_genre_audiences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the distinct movie and user counts and the rating error bar for each single genre."""
    explode_genres_expr = f"explode({single_genres('genres')})"
    genre_stats = error_bars(
        with_columns(movie_totals(ratings, movies), genre=explode_genres_expr),
        "genre",
        n_movies="count(*)",
    )
    user_genres = select_columns(
        attach(ratings, build_genre_lookup(movies)),
        "user_id",
        genre=explode_genres_expr,
    )
    user_counts = aggregate_by(user_genres, "genre", n_users="count(DISTINCT user_id)")
    return genre_stats.join(user_counts, "genre").select(
        "genre", "n_movies", "n_users", *ERROR_BAR_COLUMNS
    )


def group_sizes(totals: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Return the rating count (``size``) per movie, user and compound genre, from ``movie_totals`` and ``mean_by`` user."""
    return stack(
        [
            select_columns(totals, dimension="'movie'", size="n"),
            select_columns(user_stats, dimension="'user'", size="n_ratings"),
            select_columns(
                aggregate_by(totals, "genres", n="sum(n)"),
                dimension="'genres'",
                size="n",
            ),
        ]
    )


def log_histograms(sizes: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build a log-scale histogram of ``size`` for each ``dimension``, including empty bins.

    Bins are closed on the right and centred on multiples of their width. Groups of equal size are counted
    first; ``n`` ratings yield at most ``sqrt(2 n)`` distinct sizes, which bounds the window partition size.
    """
    size_counts = with_columns(
        aggregate_by(sizes, "dimension", "size", n="count(*)"), x="log10(size)"
    )
    with_range = with_columns(
        size_counts,
        lowest="min(x) OVER (PARTITION BY dimension)",
        highest="max(x) OVER (PARTITION BY dimension)",
    )
    with_width = with_columns(
        with_range,
        width=f"IF(highest > lowest, (highest - lowest) / {n_bins - 1}, 0.1D)",
    )
    with_origin = with_columns(
        with_width, origin="width / 2 + width * floor((lowest - width / 2) / width)"
    )
    binned_df = with_columns(
        with_origin, bin="int(greatest(ceil((x - origin) / width - 1e-8) - 1, 0))"
    )
    histograms = aggregate_by(
        aggregate_by(binned_df, "dimension", "origin", "width", "bin", n="sum(n)"),
        "dimension",
        "origin",
        "width",
        last_bin="max(bin)",
        counts="map_from_entries(collect_list(struct(bin, n)))",
    )
    return select_columns(
        with_columns(histograms, bin="explode(sequence(0, last_bin))"),
        "dimension",
        "bin",
        lower_edge="pow(10, origin + bin * width)",
        upper_edge="pow(10, origin + (bin + 1) * width)",
        n_groups="coalesce(counts[bin], 0)",
    )


def rating_spread_by_activity(ratings: DataFrame) -> DataFrame:
    """Count ratings and distinct users for each rating value within each power-of-two band of user activity."""
    user_activity = aggregate_by(
        ratings, "user_id", activity="count(*)", band=floor_power_of_two("count(*)")
    )
    activity_lookup = Lookup.of_query(user_activity, "user_id")
    user_rating_counts = attach(
        aggregate_by(ratings, "user_id", "rating", n="count(*)"), activity_lookup
    )
    band_rating_counts = aggregate_by(
        user_rating_counts, "band", "rating", n_ratings="sum(n)", n_users="count(*)"
    )
    band_totals = aggregate_by(activity_lookup.rows, "band", n="sum(activity)").hint(
        "broadcast"
    )  # At most 63 rows, one per power of two
    return select_columns(
        band_rating_counts.join(band_totals, "band"),
        *band_rating_counts.columns,
        share="n_ratings / n",
    )
