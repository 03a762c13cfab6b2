"""Small synthetic text corpora for tests, including deliberate edge cases."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = (
    "an ber co de ell for gen hi is ju ka lo men ne on pa re sta ti un ver wo".split()
)
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "digest",
    "row",
    "n",
    "size",
    "copies",
    "mask",
    "tie",
    "rank",
    "label",
    "_result",
    "a.b c",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(n_words: int, seed: int) -> str:
    """Generate random pronounceable words with occasional punctuation."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [".", ","]) for word in words)


def make_near_duplicate(text: str, n_edits: int, seed: int) -> str:
    """Return a near-duplicate of ``text`` with up to ``n_edits`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(SYLLABLES[:3])
    return " ".join(words)


EDGE_CASE_TEXTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (904, "oNE"),
    (905, "Élan\xa0vital \u2003 naïve 🙂 \x1c 漢字\x85 \x00 end\n\n"),
    (906, generate_text(40_000, 906)),
    (907, "x" * 20_000),
    (908, generate_text(60, 908)),
    (908, generate_text(60, 908)),
    (908, generate_text(60, 909)),
    (None, generate_text(60, 908)),
    (None, None),
    (-(2**63), generate_text(30, 910)),
    (2**63 - 1, generate_text(30, 910)),
]


def words_of(text: str | None) -> list[str]:
    """Tokenize ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    return (
        create_small_df(spark, rows, schema)
        .repartition(3)
        .select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES))
    )


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Collect rows into a multiset of tuples."""
    return Counter(
        map(
            tuple,
            (
                rows.select(*columns or rows.columns).collect()
                if isinstance(rows, DataFrame)
                else rows
            ),
        )
    )


def has_own_columns(row) -> bool:
    """Return whether a result row preserves the extra columns added by ``table``."""
    return all(row[name] == "own" for name in CONFLICTING_COLUMN_NAMES)
