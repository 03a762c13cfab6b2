"""Rating scale bounds and validation checks. Ratings outside the scale are still considered valid."""

LOWEST_STARS, HIGHEST_STARS = "0.5D", "5D"
IS_LIKED = "rating >= 4"


def clip_rating(rating: str) -> str:
    """Clip a rating or prediction to the rating scale. The input must not be null."""
    return f"least(greatest({rating}, {LOWEST_STARS}), {HIGHEST_STARS})"


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return f"abs({number}) < double('Infinity')"


VALIDATION_CHECKS = {
    "null_user": "user_id IS NULL",
    "null_movie": "movie_id IS NULL",
    "null_ts": "ts IS NULL",
    "bad_rating": f"(rating IS NULL OR NOT {is_finite('rating')})",
}

IS_VALID = f"(NOT ({' OR '.join(VALIDATION_CHECKS.values())}))"


def failed_check_names() -> str:
    """Build an array of the names of the validation checks that the row fails."""
    names = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in VALIDATION_CHECKS.items()
    )
    return f"array_compact(array({names}))"
