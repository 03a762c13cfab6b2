"""Rank ids within their group using compressed bitmaps and popcount directories (Jacobson 1989).

Tasks set one bit per id in 64-bit *words*, which Spark merges with a bitwise OR. A *container* covers 4,096 ids and
stores only its non-empty words, a mask marking them, and the number of set bits before each. Higher-level directories
hold counts for successively shorter id prefixes. This avoids sorting the input rows and bounds skew: regardless of
group size, a task processes at most one container or directory node per key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, measure, select_columns, aggregate_by
from halfstar.llm.joins import look_up
from halfstar.llm.steps import Table, create_empty_df, materialise

WORD_BITS = 6
CONTAINER_BITS = 2 * WORD_BITS
DIRECTORY_BITS = 13

# Offset the container keys so they start at zero and preserve the order of the signed ids.
_CONTAINER_KEY = f"shiftright(id, {CONTAINER_BITS}) + {2 ** (63 - CONTAINER_BITS)}L"
_WORD_FLAG = f"shiftleft(1L, int(shiftright(id, {WORD_BITS}) & 63))"
_ID_FLAG = "shiftleft(1L, int(id & 63))"
_LOWER_WORDS_MASK = f"~shiftleft(-1L, int(shiftright(id, {WORD_BITS}) & 63))"
_LOWER_IDS_MASK = "~shiftleft(-1L, int(id & 63))"
_SET_BITS = "filter(sequence(0, 63), bit -> bit_get({}, bit) = 1)"
_EXTRA_ROWS = "coalesce(aggregate(extras, 0L, (total, other) -> total + IF({}, other.extra, 0)), 0)"


@dataclass(frozen=True)
class RankIndex:
    """A rank/select index over the ids of each group.

    ``containers`` holds the bitmaps. ``repeats`` holds the ``extra`` row count of each duplicate id, which a single
    bit cannot represent.
    """

    containers: Table
    repeats: Table

    @classmethod
    def of(cls, members: DataFrame) -> "RankIndex":
        """Build the index from the ``group`` and ``id`` columns of a materialised table. Both must be non-null."""
        keyed = select_columns(
            members,
            "group",
            "id",
            container=_CONTAINER_KEY,
            word=f"shiftright(id, {WORD_BITS})",
        )
        words = aggregate_by(
            keyed,
            "group",
            "container",
            "word",
            bits=f"bit_or({_ID_FLAG})",
            n="count(*)",
        )
        aggs = {
            "mask": "bit_or(shiftleft(1L, int(word & 63)))",
            "by_word": "collect_list((int(word & 63), bits))",
        }
        non_empty_words = _SET_BITS.format("mask")
        containers = select_columns(
            with_columns(
                aggregate_by(words, "group", "container", n="sum(n)", **aggs),
                by_word="map_from_entries(by_word)",
            ),
            *("group", "container", "n", "mask"),
            words=f"transform({non_empty_words}, word -> by_word[word])",
            n_bits="aggregate(map_values(by_word), 0, (total, bits) -> total + bit_count(bits))",
        )
        containers = materialise(containers).rows
        stats = measure(
            containers,
            differing="min(container) ^ max(container)",
            n_extra="sum(n - n_bits)",
        )
        duplicates = Table(
            create_empty_df(members.sparkSession, "group string, id long, extra long"),
            0,
            0,
        )
        if stats.n_extra:
            duplicates = materialise(
                aggregate_by(members, "group", "id", extra="count(*) - 1").filter(
                    "extra > 0"
                )
            )
        extras = aggregate_by(
            with_columns(duplicates.rows, container=_CONTAINER_KEY),
            "group",
            "container",
            extras="collect_list((id, extra))",
        )
        directory = "aggregate(words, array(0), (sums, bits) -> sums || array(element_at(sums, -1) + bit_count(bits)))"
        indexed = with_columns(
            _with_offsets(containers, (stats.differing or 0).bit_length()),
            directory=directory,
        )
        return cls(
            materialise(
                indexed.join(extras, ["group", "container"], "left").drop("n", "n_bits")
            ),
            duplicates,
        )

    def rank(self, df: DataFrame) -> DataFrame:
        """Add ``rank``, the number of members of the row's ``group`` with a smaller ``id``, and the group's ``size``.

        The rank is null if the id is not in the index for that group.
        """
        joined = look_up(
            with_columns(df, container=_CONTAINER_KEY),
            self.containers,
            "group",
            "container",
        )
        joined = with_columns(
            joined,
            word=f"IF(mask & {_WORD_FLAG} != 0, bit_count(mask & {_LOWER_WORDS_MASK}), NULL)",
        )
        extra_rows = _EXTRA_ROWS.format("other.id < id")
        rank = f"before + directory[word] + bit_count(words[word] & {_LOWER_IDS_MASK}) + {extra_rows}"
        return select_columns(
            joined,
            *df.columns,
            "size",
            rank=f"IF(words[word] & {_ID_FLAG} != 0, {rank}, NULL)",
        )

    def select(self, runs: DataFrame, width: int) -> DataFrame:
        """Return the ``group, id, rank`` of every member in the given runs. This is the inverse of ``rank``.

        A run is a range of ``width`` consecutive ranks, identified by ``group`` and the number ``run``. The runs must
        be distinct. Only containers that overlap a run are decoded.
        """
        last_rank = (
            f"before + element_at(directory, -1) + {_EXTRA_ROWS.format('true')} - 1"
        )
        run_ids = f"explode(sequence(before div {width}, ({last_rank}) div {width}))"
        matched = select_columns(
            self.containers.rows, "group", "container", run=run_ids
        ).join(runs, ["group", "run"], "semi")
        containers = look_up(
            materialise(matched).rows,
            self.containers,
            "group",
            "container",
            how="inner",
        )
        words = containers.selectExpr(
            "*", f"posexplode({_SET_BITS.format('mask')}) AS (word, high)"
        )
        bits = words.selectExpr(
            "*", f"posexplode({_SET_BITS.format('words[word]')}) AS (n_below, low)"
        )
        base_id = (
            f"shiftleft(container - {2 ** (63 - CONTAINER_BITS)}L, {CONTAINER_BITS})"
        )
        ids = with_columns(bits, id=f"{base_id} + shiftleft(high, {WORD_BITS}) + low")
        rank = "before + directory[word] + n_below"
        first_rank = (
            f"greatest({rank} + {_EXTRA_ROWS.format('other.id < id')}, run * {width})"
        )
        last_rank = f"least({rank} + {_EXTRA_ROWS.format('other.id <= id')}, run * {width} + {width - 1})"
        in_range = with_columns(ids, first=first_rank, last=last_rank).filter(
            "first <= last"
        )
        return select_columns(
            in_range, "group", "id", rank="explode(sequence(first, last))"
        )


def _with_offsets(entries: DataFrame, n_bits: int) -> DataFrame:
    """Add ``before``, the number of group members preceding each entry, and the group's ``size``.

    Container keys may differ only in their lowest ``n_bits`` bits.
    """
    entries = with_columns(entries, node=f"shiftright(container, {DIRECTORY_BITS})")
    local_offset = "sum(n) OVER (PARTITION BY group, node ORDER BY container ROWS UNBOUNDED PRECEDING) - n"
    if n_bits <= DIRECTORY_BITS:
        return with_columns(
            entries, before=local_offset, size="sum(n) OVER (PARTITION BY group, node)"
        ).drop("node")
    nodes = materialise(
        aggregate_by(
            with_columns(entries, container="node"), "group", "container", n="sum(n)"
        )
    ).rows
    parents = select_columns(
        _with_offsets(nodes, n_bits - DIRECTORY_BITS),
        "group",
        "before",
        "size",
        node="container",
    )
    return with_columns(
        entries.join(parents, ["group", "node"]), before=f"before + {local_offset}"
    ).drop("node")
