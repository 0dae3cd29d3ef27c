"""Tests for connected components and tiled pairwise comparison within buckets."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa

from tallyloom.llm.bucket_join import compare_within_buckets
from tallyloom.llm.components import connected_components
from tests.llm.corpus import row_multiset, reference_connected_components


def test_components_match_reference_on_path_star_and_random_graphs(table):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(1_000, leaf) for leaf in range(300, 600)] + [
        (700, 700),
        (701, 702),
        (702, 701),
    ]
    edges += [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(220)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        table([*edges, (5, None)], "node long, neighbour long")
    )
    assert row_multiset(result) == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


def test_compares_each_pair_in_bucket_once_with_bounded_tile_size(spark, table):
    sizes = {0: 60, 1: 9, 2: 2, 3: 1}
    members = [
        (100 * bucket + row, bucket, size)
        for bucket, size in sizes.items()
        for row in range(size)
    ]

    def emit_pairs(tiles):
        nodes = tiles.rows["node"].to_pylist()
        pairs = [
            sorted((nodes[i], nodes[j]))
            for i in range(len(nodes))
            for j in range(tiles.first[i], tiles.stop[i])
        ]
        assert max(tiles.bounds[1:] - tiles.bounds[:-1]) < 40
        return pa.record_batch({"pair": pa.array(pairs, pa.list_(pa.int64()))})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        df = table(members, "node long, bucket long, bucket_rows long")
        result = Counter(
            tuple(row.pair)
            for row in compare_within_buckets(
                df, emit_pairs, "pair array<long>", 8
            ).collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert result == Counter(
        (a[0], b[0]) for a, b in combinations(members, 2) if a[1] == b[1]
    )
