"""UTC calendar features derived from epoch seconds."""

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
SECONDS_PER_HALF_WEEK = SECONDS_PER_WEEK // 2
SECONDS_PER_YEAR = 31_557_600  # 365.25 days

# Weeks run from Wednesday noon to Wednesday noon. This is the offset of the Unix epoch (a Thursday) within its week.
EPOCH_WEEK_OFFSET = SECONDS_PER_DAY // 2

# The Gregorian calendar repeats every 400 years. Reducing modulo this cycle avoids overflow for any 64-bit timestamp.
_GREGORIAN_CYCLE_SECONDS = 146_097 * SECONDS_PER_DAY


def week_ts(ts: str) -> str:
    """Round to the nearest Sunday 00:00, in epoch seconds. Wednesday noon rounds up to the following Sunday."""
    week_offset = f"pmod(pmod({ts}, {SECONDS_PER_WEEK}) + {EPOCH_WEEK_OFFSET}, {SECONDS_PER_WEEK})"
    return f"try_add({ts}, {SECONDS_PER_HALF_WEEK} - {week_offset})"


def week_of_year(ts: str) -> str:
    """Return the week number (1 to 53), counting seven-day blocks from 1 January. This is not the ISO week."""
    return f"int((dayofyear({_date_in_cycle(ts)}) + 6) div 7)"


def year(ts: str) -> str:
    """Return the calendar year, or null if it overflows a 32-bit integer."""
    cycles = f"({ts} div {_GREGORIAN_CYCLE_SECONDS} - int({ts} % {_GREGORIAN_CYCLE_SECONDS} < 0))"
    return f"try_cast(year({_date_in_cycle(ts)}) + 400 * {cycles} AS int)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp column."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def _date_in_cycle(ts: str) -> str:
    return f"date_from_unix_date(int(pmod({ts}, {_GREGORIAN_CYCLE_SECONDS}) div {SECONDS_PER_DAY}))"
