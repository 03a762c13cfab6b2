"""Parse and validate raw lines into typed rows. Every line is either accepted or rejected with a ``status``."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.functions.parsing import parse_decimal, parse_integer
from halfstar.operators.ranking import explode_sequence

IS_OK = "status = 'ok'"
RATING_FIELD_PARSERS = {
    "user_id": parse_integer,
    "movie_id": parse_integer,
    "rating": parse_decimal,
    "ts": parse_integer,
}


class ValidationResult(NamedTuple):
    """The rows that passed validation, and the rejected rows to quarantine."""

    accepted: DataFrame
    rejected: DataFrame


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` ('ok', 'field_count' or 'bad_value') and the typed fields, which are null unless it is 'ok'."""
    raw_fields = {
        name: f"get(_fields, {index})"
        for index, name in enumerate(RATING_FIELD_PARSERS)
    }
    values = ", ".join(
        f"{parse(raw_fields[name])} AS {name}"
        for name, parse in RATING_FIELD_PARSERS.items()
    )
    # Exploding a one-element array blocks predicate pushdown, so later filters on status do not parse the line again.
    parsed = with_columns(
        with_columns(lines, _fields="split(line, '::')"),
        _values=f"explode(array(struct({values})))",
    )
    any_null = " OR ".join(f"_values.{name} IS NULL" for name in RATING_FIELD_PARSERS)
    status = f"CASE WHEN size(_fields) != 4 THEN 'field_count' WHEN {any_null} THEN 'bad_value' ELSE 'ok' END"
    fields = {
        name: f"IF({IS_OK}, _values.{name}, NULL)" for name in RATING_FIELD_PARSERS
    }
    return select_columns(
        with_columns(parsed, status=status), *lines.columns, "status", **fields
    )


def validate_rating_lines(lines: DataFrame) -> ValidationResult:
    """Parse rating lines and assign each a ``rating_id``: the line, '#' and its number among identical lines.

    The id does not depend on the order of the lines or on how they are split across files.
    """

    def assign_rating_ids(line_counts: DataFrame, *columns: str) -> DataFrame:
        return explode_sequence(line_counts, "n", "copy").selectExpr(
            "concat(line, '#', copy) AS rating_id", *columns
        )

    # Nearly all lines are valid, so they are shuffled as raw text. The few invalid ones are selected before their shuffle.
    valid = parse_rating_lines(aggregate_by(lines, "line", n="count(*)")).filter(IS_OK)
    invalid = aggregate_by(
        parse_rating_lines(lines).filter(f"NOT {IS_OK}"), "line", "status", n="count(*)"
    )
    return ValidationResult(
        assign_rating_ids(valid, *RATING_FIELD_PARSERS),
        assign_rating_ids(invalid, "line", "status"),
    )


def validate_movie_lines(lines: DataFrame) -> ValidationResult:
    """Keep the lexicographically smallest line per movie id, and reject the rest as 'duplicate' or 'bad_id'."""
    with_valid_id = _parse_movie_lines(lines).filter("movie_id IS NOT NULL")
    deduplicated = aggregate_by(with_valid_id, "movie_id", line="min(line)")
    signed_counts = stack(
        [
            select_columns(lines, "line", n="1"),
            select_columns(deduplicated, "line", n="-1"),
        ]
    )
    remaining = explode_sequence(
        aggregate_by(signed_counts, "line", n="sum(n)").filter("n > 0"), "n", "copy"
    )
    rejected = with_columns(
        _parse_movie_lines(remaining),
        status="IF(movie_id IS NULL, 'bad_id', 'duplicate')",
    )
    return ValidationResult(_parse_movie_lines(deduplicated), rejected)


def _parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Split each line on the first two delimiters only. Missing fields default to the empty string."""
    movie_id, title, genres = (
        f"coalesce(get(split(line, '::', 3), {index}), '')" for index in range(3)
    )
    return select_columns(
        lines, "line", movie_id=parse_integer(movie_id), title=title, genres=genres
    )
