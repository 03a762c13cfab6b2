"""Connected components of the bipartite user-movie graph, in which each rating is an edge.

Each user is first merged into their lowest movie id. The remaining movie graph is then contracted iteratively: in
each pass, every node is merged into the lowest-ranked node among itself and its neighbours.

The first passes rank by id, which collapses everything around the well-connected low ids. Later passes rank by
a freshly seeded hash (Boegeholz, Brand and Todor 2020). Those remove a constant fraction of the nodes of any graph,
so even a long chain needs only logarithmically many passes.
"""

from itertools import chain, count

from pyspark.sql import DataFrame

from halfstar.frames import with_columns, select_columns, stack, aggregate_by
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import run_concurrently
from halfstar.sources.workspace import MaterializedResult, materialize, stored_with

PASSES_BY_ID = 3

_COMPONENT_AGGREGATES = {
    "first_movie_id": "min(first_movie_id)",
    "n_users": "sum(n_users)",
    "n_movies": "sum(n_movies)",
    "n_ratings": "sum(n_ratings)",
}


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return one row per component, with its lowest movie id and its user, movie and rating counts."""
    min_movie_by_user = Lookup.of_query(
        aggregate_by(ratings, "user_id", anchor="min(movie_id)"), "user_id"
    )
    movie_counts = aggregate_by(ratings, "movie_id", n_ratings="count(*)")
    nodes = stack(
        [
            select_columns(
                movie_counts,
                "n_ratings",
                node="movie_id",
                first_movie_id="movie_id",
                n_movies="1L",
            ),
            aggregate_by(
                select_columns(min_movie_by_user.rows, node="anchor"),
                "node",
                n_users="count(*)",
            ),
        ]
    )
    edges = _deduplicate_edges(attach(ratings, min_movie_by_user), "movie_id", "anchor")
    rank_expressions = chain(
        ["other"] * PASSES_BY_ID, (f"xxhash64({seed}, other)" for seed in count())
    )
    while edges.figures["n_edges"]:
        nodes, edges = _contract_graph(nodes, edges.rows, next(rank_expressions))
    return aggregate_by(nodes, "node", **_COMPONENT_AGGREGATES).drop("node")


def _contract_graph(
    nodes: DataFrame, edges: DataFrame, rank_sql: str
) -> tuple[DataFrame, MaterializedResult]:
    """Merge each node into its lowest-ranked neighbour (itself included) and return the new nodes and edges.

    ``rank_sql`` refers to the neighbour as ``other``.
    """
    adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    leaders = Lookup.of_query(
        aggregate_by(adjacency, "node", leader=f"min_by(other, {rank_sql})"), "node"
    )
    relabelled_nodes = with_columns(
        attach(nodes, leaders), node="coalesce(leader, node)"
    )
    relabelled_edges = attach(
        edges,
        leaders.giving(new_a="leader").on("a"),
        leaders.giving(new_b="leader").on("b"),
    )
    new_nodes, new_edges = run_concurrently(
        nodes.sparkSession,
        lambda: materialize(
            aggregate_by(relabelled_nodes, "node", **_COMPONENT_AGGREGATES)
        ),
        lambda: _deduplicate_edges(relabelled_edges, "new_a", "new_b"),
    )
    return new_nodes, new_edges


def _deduplicate_edges(df: DataFrame, src: str, dst: str) -> MaterializedResult:
    edges = select_columns(
        df.filter(f"{src} != {dst}"),
        a=f"least({src}, {dst})",
        b=f"greatest({src}, {dst})",
    )
    return stored_with(edges.distinct(), n_edges="count(*)")
