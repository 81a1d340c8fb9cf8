"""Tests for graph, similarity and spatial operators against brute force, on inputs dense enough to exercise every pass."""

import math
from itertools import combinations, pairwise
from random import Random

from starloom.operators.components import connected_components
from starloom.operators.neighbours import nearest_neighbours
from starloom.operators.similarity import find_similar_pairs
from starloom.sources.literals import create_arrow_dataframe
from tests.comparing import collect_sorted_rows


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def haversine_metres(
    origin: tuple[float, float], destination: tuple[float, float]
) -> int:
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    nodes = Random(1).sample(range(10**6), 1_200)
    chain_nodes = nodes[:600]
    star_nodes = nodes[600:1_100]
    pair_nodes = nodes[1_100:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2], strict=True))
    edges = [
        *pairwise(chain_nodes),
        *((star_nodes[0], leaf) for leaf in star_nodes),
        *pairs,
        *pairs,
    ]

    labels_df = connected_components(
        create_arrow_dataframe(spark, edges, "source long, target long")
    )
    nodes_by_component = {}
    for node, component in labels_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain_nodes, star_nodes, *pairs])
    )
    assert all(
        component == min(members) for component, members in nodes_by_component.items()
    )


def test_similar_pairs_in_oversized_block(spark):
    rng = Random(2)
    texts = [
        "ann " + "".join(rng.choices("abcé😀", k=rng.randint(2, 6))) for _ in range(160)
    ]
    texts += ["", "a", "ab", "ba", "ann", "ann", "ann"]
    rows = [(key, int(key % 8 == 0), text) for key, text in enumerate(texts)]
    expected = [
        (key, other_key, block, distance)
        for (key, block, text), (other_key, other_block, other_text) in combinations(
            rows, 2
        )
        if block == other_block and (distance := edit_distance(text, other_text)) <= 2
    ]
    df = create_arrow_dataframe(spark, rows, "key int, block int, text string")
    assert (
        collect_sorted_rows(
            find_similar_pairs(df, "key", ["block"], "text", max_edits=2, max_group=30)
        )
        == expected
    )


def test_nearest_neighbours_in_dense_cluster_at_pole_and_across_antimeridian(spark):
    rng = Random(3)

    def generate_points(
        count: int, max_lat: float, min_lon: float, span_degrees: float
    ) -> list[tuple[float, float]]:
        return [
            (
                max_lat - rng.uniform(0, span_degrees),
                min_lon + rng.uniform(0, span_degrees),
            )
            for _ in range(count)
        ]

    points = (
        generate_points(300, 48.0, 11.0, 0.002)
        + generate_points(100, 48.1, 10.9, 0.2)
        + [(5.0, 5.0)] * 4
    )
    points += [
        (10.0, 179.999),
        (10.0, -179.999),
        (90.0, 0.0),
        (90.0, 77.0),
        (89.999, -120.0),
        (5.000001, 5.0),
    ]
    rng.shuffle(points)
    points_by_key = dict(
        zip([-(2**63), 2**63 - 1, *range(-200, len(points) - 202)], points, strict=True)
    )
    expected = []
    for key, point in sorted(points_by_key.items()):
        distance, nearest_key = min(
            (haversine_metres(point, other_point), other_key)
            for other_key, other_point in points_by_key.items()
            if other_key != key
        )
        expected.append(
            (key, nearest_key, distance) if distance <= 1_000 else (key, None, None)
        )

    rows = [(key, *point) for key, point in points_by_key.items()]
    df = create_arrow_dataframe(
        spark, rows, "key long, latitude double, longitude double"
    )
    assert collect_sorted_rows(nearest_neighbours(df, "key", 1_000)) == expected
