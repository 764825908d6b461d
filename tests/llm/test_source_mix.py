import pytest
from pyspark.sql import functions as F

from tickerlake.llm import source_mix as sm

SCHEMA = "doc_id bigint, sources array<string>, size bigint"


def test_targets_are_capped_and_reshared():
    goal = sm.targets({"a": 100, "b": 100, "c": 1000}, {"a": 5, "b": 2, "c": 1}, 0.5)
    assert goal == {"a": 200.0, "b": 200.0, "c": 200.0}
    assert sm.targets({"a": 10, "b": 0}, {"a": 1, "b": 1}, 5) == {"a": 20.0, "b": 0.0}


def test_shared_documents_go_where_they_save_a_repetition():
    # b can only be served by the shared documents; a has its own.
    flow = sm.route({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100})
    assert flow[("a", "b"), 0]["b"] == 100 and flow[("a",), 0]["a"] == 100
    assert not sum(flow[("a",), 1].values()) + sum(flow[("a", "b"), 1].values())
    # The first choice for the shared documents has to be taken back.
    flow = sm.route({("a", "b"): 50, ("a", "c"): 50, ("b", "c"): 50}, {"a": 100, "b": 0, "c": 50})
    assert sum(sum(f.values()) for (_, layer), f in flow.items() if layer == 0) == 150


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, [f"s{i % 3}"], 1 + i % 50) for i in range(3000)]
    rows += [(i, ["s0", None], 20) for i in range(3000, 3500)] + [(9000, [], 5), (9001, None, 5),
                                                                  (9002, ["s1"], 0)]
    rows += [(9003, ["s2"], 30)] * 4 + [(None, ["s2"], 30)] * 2
    return spark.createDataFrame(rows, SCHEMA)


def test_every_source_comes_near_its_target(docs):
    mixed = sm.mix_sources(docs.withColumn("mix", F.lit(0)), "sources", "size", ["doc_id", "size"],
                           weights=(5, 2, 1), budget=0.8)
    assert mixed.count() == docs.count()
    assert mixed.where("mix.taken > 2 * size or (size = 0 and size(mix.taken_by) > 0)").count() == 0
    taken = {r[0]: r[1] for r in mixed.select(F.explode("mix.taken_by").alias("s"), "size")
             .groupBy("s").agg(F.sum("size")).collect()}
    goals = {}
    for r in mixed.where("size(sources) > 0").collect():
        names = sorted(set(r.sources), key=lambda s: (s is None, s))
        goals |= dict(zip(names, r.mix.targets))
    assert set(goals) == {"s0", "s1", "s2", None}
    assert all(abs(taken[s] - goals[s]) <= 200 for s in goals)


def test_reruns_agree_whatever_the_partitions(docs):
    def run(frame):
        return sorted((r.doc_id or -1, r.size, r.mix.taken) for r in sm.mix_sources(
            frame, "sources", "size", ["doc_id", "size"]).collect())
    assert run(docs) == run(docs.repartition(7))


def test_empty_table(docs):
    assert sm.mix_sources(docs.limit(0), "sources", "size", ["doc_id"]).count() == 0
