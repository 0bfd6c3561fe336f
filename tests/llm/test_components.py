"""Connected components of links, within one task and across tasks."""

from __future__ import annotations

import uuid

import numpy as np

from cepdim.llm import components


def roots(spark, pairs: list[tuple[int, int]], partitions: int = 1) -> dict[int, int]:
    links = spark.createDataFrame(pairs, "a long, b long").repartition(partitions)
    return {node: root for node, root in components.connected_components(links).collect()}


def expected(pairs: list[tuple[int, int]]) -> dict[int, int]:
    root = {node: node for pair in pairs for node in pair}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_a_long_chain_takes_few_jobs(spark):
    nodes = np.random.default_rng(3).permutation(400).tolist()
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "a chain of links")
    try:
        found = roots(spark, list(zip(nodes, nodes[1:])), partitions=4)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == dict.fromkeys(range(400), 0)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) <= 10


def test_links_of_several_tasks_join(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 20)
    ends = np.random.default_rng(4).integers(0, 150, (100, 2))
    pairs = [(a, b) for a, b in ends.tolist() if a != b]
    assert roots(spark, pairs, partitions=6) == expected(pairs)


def test_no_links_give_no_rows(spark):
    assert roots(spark, []) == {}
