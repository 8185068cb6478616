"""Connected groups of links, on links made up for the test."""

from vecfold.llm import jaccard
from vecfold.llm.jaccard import components
from vecfold.session import default_parallelism


def test_few_links_take_few_tasks(spark):
    held = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in held}
    try:
        for key, value in held.items():
            spark.conf.set(key, value)
        # a chain, a star and a single link
        links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(201, 200)]
        found = components(spark.createDataFrame(links, "a long, b long"))
        groups = {}
        for r in found.collect():
            groups.setdefault(r["label"], set()).add(r["node"])
        assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 130)), [200, 201]]
        assert all(label in nodes for label, nodes in groups.items())
        assert found.rdd.getNumPartitions() <= default_parallelism(spark)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


CHAINS = [(i, i + 1) for i in range(0, 300) if i % 100] + [(500, i) for i in range(501, 530)]


def _groups(found):
    groups = {}
    for r in found.collect():
        groups.setdefault(r["label"], set()).add(r["node"])
    assert all(label in nodes for label, nodes in groups.items())
    return sorted(map(sorted, groups.values()))


def test_rounds_and_one_task_find_the_same_groups(spark, monkeypatch):
    links = spark.createDataFrame(CHAINS, "a long, b long")
    wanted = [list(range(1, 101)), list(range(101, 201)), list(range(201, 301)), list(range(500, 530))]
    assert _groups(components(links)) == wanted
    monkeypatch.setattr(jaccard, "LINKS_PER_TASK", 20)
    assert _groups(components(links)) == wanted


def test_links_for_one_task_need_no_rounds(spark):
    context = spark.sparkContext
    context.setJobGroup("components", "links for one task")
    try:
        components(spark.createDataFrame(CHAINS, "a long, b long")).count()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("components")) <= 10
