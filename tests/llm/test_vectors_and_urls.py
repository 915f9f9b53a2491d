"""Vector operators against brute force, and URL rules. All rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from laurel.llm import url_filter
from laurel.llm.near_vectors import near_duplicate_vectors
from laurel.llm.nearest import nearest_neighbours


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(3)
    x = r.standard_normal((120, 16))
    x[40:60] = x[7] + r.standard_normal((20, 16)) * 0.05
    x[61] = x[60]
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16)]
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), (5, vectors[5].tolist()), *odd]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_links_match_all_pairs(table, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table, passes=4, window=64).collect()}
    assert [got[i]["n_links"] for i in range(len(vectors))] == linked.tolist()
    assert got[50]["component_id"] == 7 and got[61]["component_id"] == 60 and not got[61]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903))


def test_pairs_in_a_dense_topic_are_found(spark):
    r = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    # 3,000 vectors with a mutual cosine near 0.7, and a near copy of each of the first 300.
    topic = unit(r.standard_normal(64))
    x = unit(0.7**0.5 * topic + 0.3**0.5 * unit(r.standard_normal((3000, 64))))
    x = np.r_[x, unit(x[:300] + 0.46 * unit(r.standard_normal((300, 64))))]
    linked = (x @ x.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = near_duplicate_vectors(table, passes=4, window=64).collect()
    assert linked.sum() > 500
    assert sum(r["n_links"] for r in got) >= 0.99 * linked.sum()


def test_neighbours_of_a_full_search(table, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    got = nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=3, tables=12, probes=8).collect()
    assert {r["query_id"] for r in got} == {0, 50, 100}
    found = 0
    for q in (0, 50, 100):
        near = unit @ unit[q]
        near[q] = -2
        found += len({r["vec_id"] for r in got if r["query_id"] == q} & set(np.argsort(-near)[:3].tolist()))
    assert found >= 8


def test_small_tables_give_every_candidate(spark):
    for n in (1, 2, 6, 9):
        x = np.random.default_rng(n).standard_normal((n, 64))
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = nearest_neighbours(rows, F.col("vec_id") >= 0).collect()
        unit = x / np.linalg.norm(x, axis=1)[:, None]
        for q in range(n):
            near = unit @ unit[q]
            want = [int(i) for i in np.argsort(-near) if i != q][:5]
            own = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q]
            assert len(own) == len(want) and (n > 6 or own == want)


def test_the_longest_rule_decides(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/")]
    urls = ["https://A.Example.NET/en/1?x", "http://example.net/de", "http://example.net", "no url", None,
            "https://www.cheap-pills.example.com/en/9", "https://www.museum.example.org/en/9"]
    df = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    model = url_filter.train(url_filter.example_labels(spark))
    got = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(df, rules, model).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("example.net", "/de", "net/", "block")
    assert got[2][:3] == ("example.net", "", None)
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert (got[5][3], got[6][3]) == ("block", "allow")
