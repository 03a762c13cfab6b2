"""Similarity self-join over candidate shingle sets, processed in tiles of bounded size.

Sets are partitioned into *cells* so that similar sets mostly share one, and each cell is self-joined first. Each set
then probes the cells of other groups that may contain a match. A group (the ``party`` column) contains sets that need
no further comparison with each other: either a known connected component or the remaining sets of a cell.

To merge a large cluster of near-duplicates into one group before that step, the highest-degree sets of its cells are
chosen as *representatives* and joined recursively, which keeps the cost linear in the cluster size. No link is lost if
representatives fail to match: their cells simply stay in different groups. Only sets that resemble a large cluster
without belonging to it must probe all of its cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.llm.arrays import find_run_offsets, slice_texts, rebatch_by_key
from halfstar.llm.components import label_connected_components
from halfstar.llm.joins import look_up, salted_join
from halfstar.llm.set_index import find_similar_sets
from halfstar.llm.shingles import SimilarityConfig, compute_shingle_sets
from halfstar.llm.steps import create_empty_df, materialise

# Minimum capacity of a cell in sets, regardless of their size.
MIN_CELL_SETS = 4
# A component that fills this fraction of a cell gets one representative, plus one per SETS_PER_REPRESENTATIVE sets.
HEAVY_COMPONENT_LOAD = 1 / 32
SETS_PER_REPRESENTATIVE = 128

_LINK_SCHEMA = "set_id long, copies long, n_links long, root long"


@dataclass(frozen=True)
class CellJoin:
    """A similarity join over materialised ``texts`` with the columns ``set_id, copies, text``.

    Both public methods take materialised candidates with ``set_id, n_shingles, prefix, home``. They return one row per
    set and tile in which the set has links, with the link count weighted by copies and a ``root`` it is connected to.
    """

    texts: DataFrame
    similarity: SimilarityConfig

    def every_link(self, candidates: DataFrame) -> DataFrame:
        """Count each link once. The number of links is quadratic in the size of a near-duplicate cluster."""
        assigned = self._dealt_to_cells(candidates)
        return stack(
            [
                self._within_cells(assigned),
                self._across_parties(with_columns(assigned, party="cell")),
            ]
        )

    def spanning_links(self, candidates: DataFrame) -> DataFrame:
        """Return enough links to connect every component."""
        assigned = self._dealt_to_cells(candidates)
        local_links = self._within_cells(assigned)
        if assigned.filter("n_cells > 1").isEmpty():
            return stack(
                [
                    local_links,
                    self._across_parties(with_columns(assigned, party="cell")),
                ]
            )
        members = materialise(
            _select_heavy_component_members(
                assigned.select("set_id", "load").join(local_links, "set_id")
            )
        ).rows
        representatives = members.filter("is_delegate").select("set_id", "root")
        representative_links = self.spanning_links(
            materialise(candidates.join(representatives, "set_id", "left_semi")).rows
        )
        labels = label_connected_components(
            select_columns(
                stack([representatives, representative_links]), a="set_id", b="root"
            )
        ).renamed("root", "label")
        member_labels = select_columns(
            members.join(labels.lookup, "root", "left"),
            "set_id",
            label="coalesce(label, root)",
        )
        grouped = materialise(
            with_columns(
                assigned.join(member_labels, "set_id", "left"),
                party="coalesce(label, cell)",
            )
        ).rows
        return stack([local_links, representative_links, self._across_parties(grouped)])

    def _dealt_to_cells(self, candidates: DataFrame) -> DataFrame:
        """Assign sets to cells. ``load`` is the fraction of a cell a set fills. Cell ids are negative, unlike set ids."""
        load_expr = f"greatest(n_shingles / {self.similarity.cell_shingles}, 1 / {self.similarity.cell_sets})"
        with_load = with_columns(
            candidates, load=f"least({load_expr}, 1 / {MIN_CELL_SETS})"
        )
        home_stats = materialise(
            aggregate_by(
                with_load, "home", n_mates="count(*)", n_cells="ceil(sum(load))"
            ).filter("n_mates > 1")
        )
        cell_expr = "~shiftrightunsigned(xxhash64(home, pmod(xxhash64(set_id, n_mates), n_cells)), 1)"
        return materialise(
            with_columns(
                look_up(with_load, home_stats, "home", weight="n_mates"), cell=cell_expr
            )
        ).rows

    def _within_cells(self, assigned: DataFrame) -> DataFrame:
        tile_assignments = select_columns(
            assigned.filter("n_mates > 1"),
            "set_id",
            tile="cell",
            is_visitor="false",
            is_probe="true",
        )
        return self._join(tile_assignments)

    def _across_parties(self, assigned: DataFrame) -> DataFrame:
        """Join across groups. A ``host`` is one group's part of a cell; a tile is a host plus a cell's worth of probes."""
        assigned = with_columns(assigned, host="xxhash64(party, cell)")
        probes = self._visits(assigned)
        host_stats = materialise(
            aggregate_by(probes, "host", n="count(*)", n_tiles="ceil(sum(load))")
        )
        if not host_stats.n_rows:
            return create_empty_df(assigned.sparkSession, _LINK_SCHEMA)
        probe_side = with_columns(
            look_up(probes, host_stats, "host", weight="n"),
            part="pmod(xxhash64(host, set_id), n_tiles)",
        )
        build_side = with_columns(
            assigned.join(host_stats.lookup, "host"),
            part="explode(sequence(0L, n_tiles - 1))",
        )
        combined = stack(
            [
                with_columns(build_side, is_visitor="false"),
                with_columns(probe_side, is_visitor="true"),
            ]
        )
        return self._join(
            select_columns(
                combined,
                "set_id",
                "is_visitor",
                tile="xxhash64(host, part)",
                is_probe="is_visitor",
            )
        )

    def _visits(self, assigned: DataFrame) -> DataFrame:
        """Pair each set with the hosts of higher-numbered groups that pass the prefix and size filters.

        Groups are matched before their hosts, so a set is never paired with the many cells of its own group.
        """
        postings = select_columns(
            assigned,
            "set_id",
            "n_shingles",
            "load",
            "party",
            "host",
            shingle="explode(prefix)",
        )
        num, denom = self.similarity.threshold.as_integer_ratio()
        condition = f"own < party AND n_shingles * {num} <= largest * {denom} AND smallest * {num} <= n_shingles * {denom}"
        size_aggs = {"smallest": "min(n_shingles)", "largest": "max(n_shingles)"}

        def match_targets(probes: DataFrame, *keys: str, target_col: str) -> DataFrame:
            size_ranges = aggregate_by(postings, *keys, target_col, **size_aggs)
            return (
                salted_join(probes, size_ranges, *keys, how="inner")
                .filter(condition)
                .drop(*size_aggs)
            )

        group_matches = materialise(
            match_targets(
                with_columns(postings, own="party").drop("party", "host"),
                "shingle",
                target_col="party",
            )
        ).rows
        return materialise(
            match_targets(group_matches, "shingle", "party", target_col="host")
            .select("set_id", "load", "host")
            .distinct()
        ).rows

    def _join(self, tile_assignments: DataFrame) -> DataFrame:
        tile_texts = self.texts.join(materialise(tile_assignments).lookup, "set_id")
        # Range partitioning balances row counts, whereas hash partitioning could send several full tiles to one task.
        tiles = tile_texts.repartitionByRange("tile").sortWithinPartitions(
            "tile", "is_visitor", "set_id"
        )
        return materialise(
            tiles.mapInArrow(
                partial(_join_tiles, similarity=self.similarity), _LINK_SCHEMA
            )
        ).rows


def _select_heavy_component_members(linked_sets: DataFrame) -> DataFrame:
    """Return the members of heavy within-cell components, flagging the highest-degree (most central) as representatives."""
    ranked = with_columns(
        linked_sets,
        n_members="count(*) OVER (PARTITION BY root)",
        weight="sum(load) OVER (PARTITION BY root)",
        place="row_number() OVER (PARTITION BY root ORDER BY n_links + copies DESC, set_id)",
    )
    is_representative = f"place <= 1 + n_members div {SETS_PER_REPRESENTATIVE}"
    return select_columns(
        ranked.filter(f"weight >= {HEAVY_COMPONENT_LOAD}"),
        "set_id",
        "root",
        is_delegate=is_representative,
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        texts = batch["text"]
        shingle_sets = [
            codes
            for chunk in slice_texts(texts)
            for codes in compute_shingle_sets(texts[chunk], similarity.width)
        ]
        ids, copies, is_visitor, is_probe = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("set_id", "copies", "is_visitor", "is_probe")
        )
        n_links = np.zeros(len(batch), np.int64)
        roots = ids.copy()
        for start, stop in pairwise(find_run_offsets(batch["tile"].to_numpy())):
            tile = slice(start, stop)
            n_indexed = np.count_nonzero(~is_visitor[tile])
            probes = np.flatnonzero(is_probe[tile])
            for probe, matches in find_similar_sets(
                shingle_sets[tile], n_indexed, probes, similarity.threshold
            ):
                probe, matches = probe + start, matches + start
                n_links[probe] += copies[matches].sum()
                n_links[matches] += copies[probe] * is_visitor[probe]
                if (roots[matches] != roots[probe]).any():
                    roots_to_merge = np.append(roots[matches], roots[probe])
                    roots[tile][
                        np.isin(roots[tile], roots_to_merge)
                    ] = roots_to_merge.min()
        yield pa.record_batch(
            {"set_id": ids, "copies": copies, "n_links": n_links, "root": roots}
        ).filter(n_links > 0)
