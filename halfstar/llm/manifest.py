"""A Merkle manifest of a dataset (Merkle 1987): one root hash and a short inclusion proof for every row.

Each group of rows has its own tree, with leaves ordered by id, and a top tree combines the group roots (*subroots*).
``rank_bitmaps`` assigns every leaf its position without sorting. The position maps to a *tile* (a fixed-size subtree)
and a slot within it, so a single shuffle fills the slot arrays of all tiles and reduces each by several levels. Proofs
are propagated top-down once per tile, and expanded per row only after the row is joined to its tile. Digests are
SHA-256 in lower-case hex.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from halfstar.frames import with_columns, measure, select_columns, stack, aggregate_by
from halfstar.llm.joins import look_up, salted_join
from halfstar.llm.prefix_sums import add_prefix_sum
from halfstar.llm.rank_bitmaps import RankIndex
from halfstar.llm.steps import (
    Table,
    load_tables,
    create_empty_df,
    save_tables,
    materialise,
)
from halfstar.operators.ranking import with_global_row_number
from halfstar.sources import files

_EMPTY_PROOF = (
    "CAST(array() AS array<struct<left: array<string>, right: array<string>>>)"
)


@dataclass(frozen=True)
class Layout:
    """The leaf encoding and tree shape of a manifest.

    A leaf is the hash of ``doc_id`` and the ``fields``, each encoded as ``<UTF-8 byte count>:<value>``, or ``-`` if
    null. Rows are grouped by ``group_by``, which must be one of the fields. While a level has more than one node,
    every ``fanout`` consecutive nodes are hashed into a parent, including a single trailing node. ``tile_slots`` does
    not affect the result.
    """

    fields: Sequence[str] = ("source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fanout: int = 8
    tile_slots: int = 512

    def __post_init__(self) -> None:
        object.__setattr__(self, "fields", tuple(self.fields))
        if self.group_by not in self.fields or not 2 <= self.fanout <= self.tile_slots:
            raise ValueError(
                "Group by one of the fields, with a fanout from 2 up to the slots of a tile"
            )

    @property
    def tile_levels(self) -> int:
        """The number of tree levels reduced within one tile."""
        return next(
            levels
            for levels in count(1)
            if self.fanout ** (levels + 1) > self.tile_slots
        )

    @property
    def tile_width(self) -> int:
        """The number of input nodes in a full tile."""
        return self.fanout**self.tile_levels


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset. ``root`` is None for an empty dataset. ``ties`` orders leaves that share an id."""

    layout: Layout
    root: str | None
    index: RankIndex
    ties: Table
    tiles: Table

    @classmethod
    def build(cls, docs: DataFrame, layout: Layout = Layout()) -> "Manifest":
        """Build a manifest with one leaf per row, including duplicates. Each text is hashed once, before any shuffle.

        Groups are ordered by their UTF-8 bytes, nulls first. Within a group, null ids sort last and rows with the same
        id are ordered by hash. Null and empty values hash differently. Columns outside the layout are ignored.
        """
        leaves = materialise(_leaves(docs, layout)).rows
        index = RankIndex.of(leaves)
        leaves, ties = _break_ties(leaves, index.repeats)
        nodes = select_columns(
            index.rank(leaves), "group", "size", position="rank + tie", digest="leaf"
        )
        layers = _build_tile_layers(nodes, layout)
        subroots = materialise(
            stack(
                select_columns(tiles.filter("is_top"), "group", "digest")
                for tiles in layers
            )
        )
        top_nodes = with_columns(
            with_global_row_number(subroots.rows, ["group"], "position"),
            position="position - 1",
        )
        top_layers = _build_tile_layers(
            with_columns(top_nodes, group="''", size=f"{subroots.n_rows}L"), layout
        )
        root_proof = select_columns(
            top_layers[-1], "group", subroot="digest", proof=_EMPTY_PROOF
        )
        top_proofs = _build_node_proofs(
            _propagate_proofs(top_layers, root_proof, layout), layout
        ).select("position", "proof")
        subroot_proofs = materialise(
            select_columns(
                top_nodes.join(top_proofs, "position"),
                "group",
                "proof",
                subroot="digest",
            )
        ).rows
        root = measure(top_layers[-1], root="max(digest)").root
        return cls(
            layout,
            root,
            index,
            ties,
            materialise(_propagate_proofs(layers, subroot_proofs, layout)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by ``save``."""
        metadata = files.read_json(spark, f"{path}/manifest.json")
        tables = load_tables(spark, path)
        layout = Layout(**metadata["layout"])
        return cls(
            layout,
            metadata["root"],
            RankIndex(tables.pop("containers"), tables.pop("repeats")),
            **tables,
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory."""
        save_tables(path, **vars(self.index), ties=self.ties, tiles=self.tiles)
        metadata = {"root": self.root, "layout": asdict(self.layout)}
        files.write_json(
            self.tiles.rows.sparkSession, f"{path}/manifest.json", metadata
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify rows against the root, returning ``doc_id, leaf, listed_leaf, subroot, root, proof, folded_root, verified``.

        ``leaf`` is the hash of the input row, and ``listed_leaf`` is the hash stored at its position in the manifest.
        ``proof`` holds the ``left`` and ``right`` siblings at each level, and ``folded_root`` is the root recomputed
        from them and ``leaf``. A row whose group and id are not in the manifest has no proof and fails verification.
        Rows are checked independently, so duplicates are preserved and empty input gives empty output.
        """
        ranked = look_up(
            self.index.rank(materialise(_leaves(docs, self.layout)).rows),
            self.ties,
            "leaf",
        )
        with_tiles = _assign_tiles(
            with_columns(ranked.drop("size"), position="rank + coalesce(tie, 0)"),
            self.layout,
        )
        joined = salted_join(
            materialise(with_tiles).rows, self.tiles.rows.hint("merge"), "group", "tile"
        )
        with_proofs = select_columns(
            joined,
            "doc_id",
            "leaf",
            listed_leaf="level_0[slot]",
            subroot="subroot",
            root=f"'{self.root}'" if self.root else "string(NULL)",
            proof=_proof_expr(self.layout),
        )
        parent_hash_expr = (
            "(node, step) -> sha2(concat_ws('', step.left, node, step.right), 256)"
        )
        recomputed = with_columns(
            with_proofs, folded_root=f"aggregate(proof, leaf, {parent_hash_expr})"
        )
        return with_columns(recomputed, verified="coalesce(folded_root = root, false)")

    def changes(self, newer: "Manifest") -> DataFrame:
        """Diff two versions of a dataset using only their manifests. Unlike ``verify``, this detects deleted rows.

        Returns ``group, doc_id, change, n_removed, n_added`` for each id whose rows differ, where ``change`` is
        ``added``, ``removed`` or ``altered``. A row that changed group is removed from one and added to the other. A
        null id is reported as the maximum signed 64-bit integer. Identical tiles are skipped, so an in-place update
        costs one tile, while an insert or delete shifts the rest of its group. Raises ``ValueError`` if the layouts
        differ.
        """
        if self.layout != newer.layout:
            raise ValueError("Only manifests of the same layout can be compared")
        deltas = [
            with_columns(self._leaves_unlike(newer), sign="-1"),
            with_columns(newer._leaves_unlike(self), sign="1"),
        ]
        net_changes = aggregate_by(
            stack(deltas), "group", "id", "leaf", n="sum(sign)"
        ).filter("n != 0")
        return select_columns(
            aggregate_by(
                net_changes,
                "group",
                "id",
                n_removed="sum(greatest(-n, 0))",
                n_added="sum(greatest(n, 0))",
            ),
            group="IF(group = '', NULL, substr(group, 2))",
            doc_id="id",
            change="CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'altered' END",
            n_removed="n_removed",
            n_added="n_added",
        )

    def _leaves_unlike(self, other: "Manifest") -> DataFrame:
        """Return ``group, id, leaf`` from tiles with no match in ``other``, comparing tiles by their highest stored level."""
        width = self.layout.tile_width
        join_keys = ["group", "tile", f"level_{self.layout.tile_levels - 1}"]
        self_tiles, other_tiles = (
            manifest.tiles.rows.select(join_keys) for manifest in (self, other)
        )
        unmatched = materialise(
            self_tiles.join(other_tiles.hint("merge"), join_keys, "anti").select(
                "group", "tile"
            )
        )
        tiles = self.tiles.rows.join(unmatched.lookup, ["group", "tile"])
        leaves = tiles.selectExpr(
            "group", "tile", "posexplode(level_0) AS (slot, leaf)"
        )
        ranked = select_columns(leaves, "group", "leaf", rank=f"tile * {width} + slot")
        ids = self.index.select(unmatched.renamed("group", "run").rows, width)
        return ranked.join(ids.hint("merge"), ["group", "rank"]).drop("rank")


def _leaves(docs: DataFrame, layout: Layout) -> DataFrame:
    """Compute each row's ``leaf`` hash, plus non-null ``group`` and ``id`` keys that preserve the sort order."""
    value_exprs = [f"string(`{name}`)" for name in ("doc_id", *layout.fields)]
    length_prefixed = [
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in value_exprs
    ]
    return select_columns(
        docs,
        doc_id="bigint(doc_id)",
        group=f"coalesce(concat(':', string(`{layout.group_by}`)), '')",
        id=f"coalesce(bigint(doc_id), {2**63 - 1}L)",
        leaf=f"sha2(concat({', '.join(length_prefixed)}), 256)",
    )


def _break_ties(leaves: DataFrame, duplicate_ids: Table) -> tuple[DataFrame, Table]:
    """Return the leaves with a zero-based ``tie`` index within each id, and the minimum index of each tied leaf hash."""
    if not duplicate_ids.n_rows:
        return with_columns(leaves, tie="0L"), Table(
            create_empty_df(leaves.sparkSession, "leaf string, tie long"), 0, 0
        )
    flagged = materialise(
        with_columns(
            look_up(leaves, duplicate_ids, "group", "id"), place="struct(group, id)"
        )
    ).rows
    duplicates = with_columns(
        flagged.filter("extra IS NOT NULL"), has_no_id="doc_id IS NULL"
    )
    tied = add_prefix_sum(duplicates, "place", ["has_no_id", "leaf"], "1L", "tie")
    all_leaves = stack(
        [with_columns(flagged.filter("extra IS NULL"), tie="0L"), tied]
    ).select(*leaves.columns, "tie")
    return materialise(all_leaves).rows, materialise(
        aggregate_by(tied, "leaf", tie="min(tie)")
    )


def _assign_tiles(nodes: DataFrame, layout: Layout) -> DataFrame:
    return with_columns(
        nodes,
        tile=f"position div {layout.tile_width}",
        slot=f"int(position % {layout.tile_width})",
    )


def _build_tile_layers(nodes: DataFrame, layout: Layout) -> list[DataFrame]:
    """Build the tiles of each layer, bottom-up. Each node carries its ``position`` and the ``size`` of its group."""
    fanout = layout.fanout
    slot_maps = aggregate_by(
        _assign_tiles(nodes, layout),
        "group",
        "tile",
        "size",
        slots="map_from_entries(collect_list((slot, digest)))",
    )
    tiles = with_columns(
        slot_maps,
        level_0="transform(sequence(0, cardinality(slots) - 1), slot -> slots[slot])",
    ).drop("slots")
    for level in range(layout.tile_levels):
        child_col = f"level_{level}"
        parent_hash_expr = (
            f"first -> sha2(array_join(slice({child_col}, first, {fanout}), ''), 256)"
        )
        parents_expr = f"transform(sequence(1, cardinality({child_col}), {fanout}), {parent_hash_expr})"
        tiles = with_columns(
            tiles,
            **{
                f"level_{level + 1}": f"IF(size > {fanout**level}, {parents_expr}, {child_col})"
            },
        )
    root_col = f"level_{layout.tile_levels}"
    tiles = materialise(
        with_columns(
            tiles, digest=f"{root_col}[0]", is_top=f"size <= {layout.tile_width}"
        ).drop(root_col)
    ).rows
    next_size_expr = f"(size - 1) div {layout.tile_width} + 1"
    next_nodes = select_columns(
        tiles.filter("NOT is_top"),
        "group",
        "digest",
        position="tile",
        size=next_size_expr,
    )
    return (
        [tiles]
        if next_nodes.isEmpty()
        else [tiles, *_build_tile_layers(next_nodes, layout)]
    )


def _propagate_proofs(
    layers: list[DataFrame], subroot_proofs: DataFrame, layout: Layout
) -> DataFrame:
    """Propagate proofs down from each group's root, adding ``subroot`` and the tile root's ``proof`` to the bottom tiles."""
    tile_proofs = with_columns(
        subroot_proofs.join(layers[0].filter("is_top"), "group", "left_semi"), tile="0L"
    )
    if len(layers) > 1:
        node_proofs = _build_node_proofs(
            _propagate_proofs(layers[1:], subroot_proofs, layout), layout
        )
        tile_proofs = stack(
            [tile_proofs, node_proofs.withColumnRenamed("position", "tile")]
        )
    return (
        layers[0]
        .join(tile_proofs.hint("merge"), ["group", "tile"])
        .drop("digest", "is_top")
    )


def _build_node_proofs(tiles: DataFrame, layout: Layout) -> DataFrame:
    slots = with_columns(tiles, slot="explode(sequence(0, cardinality(level_0) - 1))")
    return select_columns(
        slots,
        "group",
        "subroot",
        position=f"tile * {layout.tile_width} + slot",
        proof=_proof_expr(layout),
    )


def _proof_expr(layout: Layout) -> str:
    """Build the SQL expression for the proof of a tile's ``slot``, skipping levels where the group has a single node."""
    fanout, steps = layout.fanout, []
    for level in range(layout.tile_levels):
        node = f"int(slot div {fanout**level})"
        left = (
            f"slice(level_{level}, {node} - {node} % {fanout} + 1, {node} % {fanout})"
        )
        right = f"slice(level_{level}, {node} + 2, {fanout - 1} - {node} % {fanout})"
        steps.append(
            f"IF(size > {fanout**level}, array(struct({left} AS left, {right} AS right)), {_EMPTY_PROOF})"
        )
    return f"concat({', '.join(steps)}, proof)"
