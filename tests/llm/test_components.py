"""Connected components of graphs whose links lie in many tasks."""

import random

from txnscope.llm.components import components


def test_chain_and_star_over_many_tasks_take_few_jobs(spark):
    """Jobs of a Spark application add up to most of the time on small graphs, so they are counted."""
    chain = [(i, i + 1) for i in range(400)]
    star = [(1000, i) for i in range(1001, 1400)]
    links = [*chain, *star, (5000, 5001)]
    random.Random(1).shuffle(links)
    context = spark.sparkContext
    graph = spark.createDataFrame(links, "a long, b long").repartition(16)
    context.setJobGroup("components", "components")
    try:
        found = {r.vertex: r.root for r in components(graph).collect()}
        jobs = len(context.statusTracker().getJobIdsForGroup("components"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert set(found) == {x for link in links for x in link}
    groups = {}
    for vertex, root in found.items():
        groups.setdefault(root, set()).add(vertex)
    assert all(root in members for root, members in groups.items())
    assert sorted(map(sorted, groups.values())) == [list(range(401)), list(range(1000, 1400)), [5000, 5001]]
    assert jobs < 20
