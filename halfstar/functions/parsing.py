"""Strict number parsing. A plain cast would also accept exponents, plus signs, tabs and ``NaN``."""

from halfstar.functions.validity import is_finite


def parse_integer(text: str) -> str:
    """Parse ASCII digits, with an optional minus sign and surrounding spaces, as a bigint. Invalid input gives null."""
    return rf"IF({text} RLIKE r'\A *-?[0-9]+ *\z', try_cast({text} AS bigint), NULL)"


def release_year(title: str) -> str:
    """Extract the parenthesised four-digit year at the end of a title, or null if there is none."""
    return rf"try_cast(regexp_extract({title}, r'\(([0-9]{{4}})\) *\z') AS int)"


def parse_decimal(text: str) -> str:
    """Parse a finite double in ``parse_integer`` format plus an optional fractional part. Invalid input gives null."""
    number = f"try_cast({text} AS double)"
    return rf"IF({text} RLIKE r'\A *-?[0-9]+(\.[0-9]+)? *\z' AND {is_finite(number)}, {number}, NULL)"
