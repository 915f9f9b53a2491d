"""Ratings of nominees: the conditions of the best ratings, computed plainly."""

import math
from collections import defaultdict
from dataclasses import replace

import duckdb
import pytest

from laurel import jobs
from laurel.plans import strength
from laurel.plans.strength import nominee_strength
from laurel.sources.tables import Catalogue


def slopes(ratings, members, nominations):
    """Derivative of the penalised log likelihood by each log rating, one field at a time."""
    slope = {e: -math.log(r) for e, r in ratings.items()}
    strength = {n: math.prod(ratings[e] for e in members[n]) for n, _, _ in nominations}
    losers = defaultdict(list)
    for n, field, won in nominations:
        if not won:
            losers[field].append(n)
    for n, field, won in nominations:
        if won and field is not None:
            total = strength[n] + sum(strength[x] for x in losers[field])
            for x in (n, *losers[field]):
                for e in members[x]:
                    slope[e] += (x == n) - strength[x] / total
    return slope


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ratings_are_the_best_ones(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = dict(map(tuple, jobs.nominee_strength(spark, path).collect()))
    nominations = duckdb.execute(f"""SELECT nomination_id, category_edition_id, coalesce(won = '1.0', false)
                                     FROM read_parquet('{path}/nomination.parquet')""").fetchall()
    known, members = {n for n, _, _ in nominations}, defaultdict(set)
    for e, n in duckdb.execute(f"""SELECT entity_id, nomination_id FROM read_parquet('{path}/nomination_entity.parquet')
                                   WHERE entity_id IN (SELECT entity_id FROM read_parquet('{path}/entity.parquet'))""").fetchall():
        if n in known:
            members[n].add(e)
    assert got.keys() == set().union(*members.values())
    # The function bends by at least 1 everywhere, so a gradient this short proves ratings within 1 %.
    assert math.hypot(*slopes(got, members, nominations).values()) <= 0.01


def test_blocks_and_parts_do_not_change_the_ratings(spark, data_root, monkeypatch):
    cat = Catalogue.read(spark, f"{data_root}/sf0.001")
    whole = dict(map(tuple, nominee_strength(cat).collect()))
    monkeypatch.setattr(strength, "BLOCK_LINKS", 200)
    monkeypatch.setattr(strength, "PART_LINKS", 300)
    assert dict(map(tuple, nominee_strength(cat).collect())) == pytest.approx(whole, rel=0.02)


def made_up(spark, data_root, nominations, links):
    cat = Catalogue.read(spark, f"{data_root}/sf0.001")
    wanted = spark.createDataFrame(nominations, "nomination_id string, category_edition_id string, won string")
    pairs = spark.createDataFrame(links, "entity_id string, nomination_id string")
    return replace(cat, nomination=wanted, nomination_entity=pairs, entity=pairs.select("entity_id").distinct())


def test_strong_rivals_count_more_and_fields_without_winner_do_not(spark, data_root):
    # a beats the often successful s, b beats the never successful w; x and y met no winner.
    fields = [("s", "l1"), ("s", "l2"), ("s", "l3"), ("l4", "w"), ("l5", "w"), ("a", "s"), ("b", "w")]
    nominations = [(f"{i}{k}", str(i), "1.0" if k == 0 else "0.0") for i in range(len(fields)) for k in (0, 1)]
    links = [(e, f"{i}{k}") for i, pair in enumerate(fields) for k, e in enumerate(pair)]
    nominations += [("x0", "x", "0.0"), ("y0", None, "1.0"), ("z0", "x", None)]
    links += [("x", "x0"), ("y", "y0"), ("x", "x0"), ("lost", "nowhere")]
    got = dict(map(tuple, nominee_strength(made_up(spark, data_root, nominations, links)).collect()))
    assert got["a"] > got["b"] > 1 > got["w"] and got["x"] == got["y"] == 1.0 and "lost" not in got
    assert got["l1"] == pytest.approx(got["l2"], rel=1e-9)


def test_no_links_give_no_ratings(spark, data_root):
    assert nominee_strength(made_up(spark, data_root, [("n", "f", "1.0")], [])).count() == 0
