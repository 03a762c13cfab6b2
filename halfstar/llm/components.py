"""Connected components by iterative graph contraction (Boegeholz, Brand and Todor 2020)."""

from pyspark.sql import DataFrame

from halfstar.frames import select_columns, aggregate_by
from halfstar.llm.joins import look_up
from halfstar.llm.steps import Table, materialise


def label_connected_components(edges: DataFrame, depth: int = 0) -> Table:
    """Return a component ``label`` for each ``node`` that the edges ``(a, b)`` connect to another node.

    Each node is mapped to the lowest-ranked of itself and its neighbours, and the contracted graph is labelled
    recursively. The first pass ranks by id, which collapses stars around their smallest node. Later passes rank
    by a new hash each time, so even a long chain needs only a logarithmic number of passes.
    """
    adjacency = edges.filter("a != b").selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
    )
    rank_expr = f"xxhash64(other, {depth})" if depth else "other"
    representatives = materialise(
        aggregate_by(
            adjacency, "node", label=f"min_by(other, {rank_expr})", degree="count(*)"
        )
    )
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = look_up(
            relabelled,
            representatives.renamed(endpoint, f"new_{endpoint}", "n"),
            endpoint,
            how="inner",
            weight="n",
        ).drop("n")
    cross_edges = select_columns(
        relabelled.filter("new_a != new_b"),
        a="least(new_a, new_b)",
        b="greatest(new_a, new_b)",
    )
    contracted_edges = materialise(cross_edges.distinct())
    labels = representatives.rows.drop("degree")
    if not contracted_edges.n_rows:
        return representatives._replace(rows=labels)
    merged_labels = label_connected_components(
        contracted_edges.rows, depth + 1
    ).renamed("label", "merged")
    return materialise(
        select_columns(
            look_up(labels, merged_labels, "label"),
            "node",
            label="coalesce(merged, label)",
        )
    )
