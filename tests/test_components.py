"""Test connected components against a union-find reference implementation."""

from halfstar.frames import select_columns
from halfstar.operators.components import connected_components
from halfstar.plans import exploration


def test_components_match_union_find(spark, world):
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for rating in world.ratings.itertuples():
        parents[find_root(("user", rating.user_id))] = find_root(
            ("movie", rating.movie_id)
        )
    groups = world.ratings.groupby(
        world.ratings.movie_id.map(lambda movie_id: find_root(("movie", movie_id)))
    )
    expected = [
        (g.movie_id.min(), g.user_id.nunique(), g.movie_id.nunique(), len(g))
        for _, g in groups
    ]
    assert len(expected) > 3
    assert sorted(
        map(tuple, exploration.rating_components(spark, world.folder).collect())
    ) == sorted(expected)


def test_components_converge_on_long_chains(spark):
    edges = select_columns(
        spark.range(200).filter("id != 121"),
        user_id="id div 2",
        movie_id="(id + 1) div 2",
    )
    assert sorted(map(tuple, connected_components(edges).collect())) == [
        (0, 61, 61, 121),
        (61, 39, 40, 78),
    ]
