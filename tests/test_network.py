"""Distances and prominence against direct computations, with and without broadcasts."""

from collections import defaultdict
from dataclasses import replace

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from laurel import jobs
from laurel.operators.skew import DealtRows
from laurel.plans import network
from laurel.sources.tables import Catalogue


@pytest.fixture(params=["broadcast", "shuffle"])
def joins(request, spark):
    """Small tables are broadcast, or (as with large ones) nothing is."""
    if request.param == "shuffle":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def members(folder):
    """Entities of every nomination, by links that count."""
    found = defaultdict(set)
    for entity, nomination in duckdb.execute(f"""
            SELECT entity_id, nomination_id FROM read_parquet('{folder}/nomination_entity.parquet')
            WHERE entity_id IN (SELECT entity_id FROM read_parquet('{folder}/entity.parquet'))
              AND nomination_id IN (SELECT nomination_id FROM read_parquet('{folder}/nomination.parquet'))""").fetchall():
        found[nomination].add(entity)
    return list(found.values())


def distances(groups, start):
    near = defaultdict(set)
    for group in groups:
        for entity in group:
            near[entity] |= group
    found = {start: 0} if start in near else {}
    newest = list(found)
    while newest:
        newest = list({other for entity in newest for other in near[entity]} - found.keys())
        found.update(dict.fromkeys(newest, max(found.values()) + 1))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distances_equal_a_plain_search(spark, data_root, folder, joins):
    got = dict(map(tuple, jobs.collaboration_distance(spark, f"{data_root}/{folder}").collect()))
    assert got == distances(members(f"{data_root}/{folder}"), "co0000001") and max(got.values()) > 2
    component = {r["entity_id"]: r["component"] for r in
                 jobs.collaboration_components(spark, f"{data_root}/{folder}").collect()}
    assert {e for e, c in component.items() if c == component["co0000001"]} == got.keys()


def made_up(spark, data_root, groups):
    """A catalogue with one nomination per group of entities."""
    cat = Catalogue.read(spark, f"{data_root}/sf0.001")
    links = [(e, f"n{i}") for i, group in enumerate(groups) for e in group]
    return replace(cat, entity=spark.createDataFrame([(e, e) for e in {e for e, _ in links}], cat.entity.schema),
                   nomination=spark.createDataFrame([(f"n{i}",) for i in range(len(groups))], "nomination_id string"),
                   nomination_entity=spark.createDataFrame(links, cat.nomination_entity.schema))


def test_distances_along_a_chain_and_from_nowhere(spark, data_root):
    cat = made_up(spark, data_root, [{f"e{i}", f"e{i + 1}"} for i in range(9)] + [{"far"}, {"E0"}])
    assert dict(map(tuple, network.collaboration_distance(cat, "e0").collect())) == {f"e{i}": i for i in range(10)}
    assert dict(map(tuple, network.collaboration_distance(cat, "far").collect())) == {"far": 0}
    assert network.collaboration_distance(cat, "nobody").count() == 0


def prominence(groups, follow=0.85):
    """The exact solution of the linear system."""
    names = sorted(set().union(*groups))
    at = {e: i for i, e in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for group in groups:
        rows = [at[e] for e in group]
        weights[np.ix_(rows, rows)] += 1
    np.fill_diagonal(weights, 0)
    total = weights.sum(0)
    passed = np.where(total > 0, weights / np.maximum(total, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - follow * passed,
                                           np.full(len(names), (1 - follow) / len(names)))))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prominence_equals_the_exact_solution(spark, data_root, folder, joins):
    got = dict(map(tuple, jobs.entity_prominence(spark, f"{data_root}/{folder}").collect()))
    want = prominence(members(f"{data_root}/{folder}"))
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 0.002
    assert max(abs(got[e] / p - 1) for e, p in want.items()) < 0.002


def test_prominence_of_those_alone_and_of_a_star(spark, data_root):
    groups = [{"hub", f"e{i}"} for i in range(30)] + [{"one"}, {"two"}, {"two"}]
    got = dict(map(tuple, network.entity_prominence(made_up(spark, data_root, groups)).collect()))
    want = prominence(groups)
    assert max(abs(got[e] / p - 1) for e, p in want.items()) < 0.002
    assert got["one"] == got["two"] == min(got.values())
    assert network.entity_prominence(made_up(spark, data_root, [{"one"}])).first()["prominence"] == pytest.approx(1)


def test_dealt_rows_stay_in_place_when_values_join_them(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, F.lit(-1)).otherwise(F.col("id") % 500).alias("key"), "id")
    values = spark.range(-1, 400).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    dealt = DealtRows(rows, "key", "dealt")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = dealt.join(values)
        to_rows = joined._jdf.queryExecution().executedPlan().toString().partition("SortMergeJoin")[2].partition("FileScan")[0]
        assert to_rows and "Exchange" not in to_rows
        assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, rows.join(values, "key").collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        dealt.forget()
