"""SQL literals and numeric expressions."""

from collections.abc import Iterable, Mapping


def double(value: float | None) -> str:
    """Build a full-precision double literal. Spark SQL would parse a bare ``0.1`` as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_literal(elements: Iterable[object]) -> str:
    """Build an array literal from integers or SQL expressions."""
    return f"array({', '.join(map(str, elements))})"


def map_literal(entries: Mapping[object, object]) -> str:
    """Build a map literal whose keys and values are integers or SQL expressions."""
    return f"map({', '.join(f'{key}, {value}' for key, value in entries.items())})"


def floor_power_of_two(count: str) -> str:
    """Round a positive count down to the nearest power of two."""
    return f"shiftleft(1L, length(bin({count})) - 1)"


def rmse(prediction: str, actual: str = "rating") -> str:
    """Aggregate: root mean squared error over the rows with a non-null prediction."""
    return f"sqrt(avg(pow(({prediction}) - {actual}, 2)))"


def regularised_mean(residual: str, lam: float) -> str:
    """Aggregate: mean shrunk towards zero, as if the group had ``lam`` extra rows with a zero residual."""
    return f"sum({residual}) / (count(*) + {double(lam)})"


def truncate_score(score: str) -> str:
    """Round a score to nine decimals so that floating-point summation order does not affect rankings."""
    return f"round({score}, 9)"
