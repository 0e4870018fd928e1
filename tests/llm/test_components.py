"""Connected components on links that many nodes share."""

from __future__ import annotations

import random

from shoplens.llm import components


def test_a_large_group_keeps_about_one_link_for_each_node(spark):
    links = spark.createDataFrame([(100 + i, hub) for i in range(500) for hub in range(30)], "a long, b long")
    assert components._to_smallest(links).count() < 600
    assert {(r.node, r.label) for r in components.connected_components(links).collect()} == {(n, 0) for n in [*range(30), *range(100, 600)]}


def test_components_equal_a_plain_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(190)] + [(900, 900), (901, 902), (903, 902)]
    label = {n: n for link in links for n in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.label) for r in found) == sorted(label.items())
