"""Queries without reference SQL, checked against brute-force Python versions."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from laurel import jobs
from laurel.operators.components import connected_components
from laurel.operators.edit_distance import one_edit_pairs
from laurel.operators.token_merge import merge_groups

FOLDERS = ["sf0.01", "odd"]


def country_rows(folder):
    con = duckdb.connect()
    return con.execute(f"""
        SELECT n.name, count(*) AS nominations, count(*) FILTER (WHERE n.won = '1.0') AS wins
        FROM read_parquet('{folder}/nomination.parquet') n
        JOIN read_parquet('{folder}/category_edition.parquet') ce USING (category_edition_id)
        WHERE ce.category_id = 46 AND n.name IS NOT NULL AND n.name <> 'nan'
          AND n.film_id IN (SELECT film_id FROM read_parquet('{folder}/film.parquet'))
        GROUP BY n.name""").fetchall()


def walk(rows, exempt=("Czech", "German")):
    """The merge walk read literally: rows in rank order, groups in creation order."""
    ordered = sorted(rows, key=lambda r: (-r[2], -r[1], r[0].encode("utf-8")))
    groups = []
    alias = {}
    for name, noms, wins in ordered:
        if not groups or any(w in name for w in exempt):
            groups.append([name, noms, wins])
            alias[name] = (name, True)
            continue
        hit = None
        for tok in name.split(" ") + name.split(";"):
            for g in groups:
                if tok in g[0]:
                    hit = g
                    break
            if hit:
                break
        if hit is None:
            groups.append([name, noms, wins])
            alias[name] = (name, True)
        else:
            hit[1] += noms
            hit[2] += wins
            alias[name] = (hit[0], False)
    return groups, alias


@pytest.mark.parametrize("folder", FOLDERS)
def test_country_medals_and_aliases_follow_the_walk(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    groups, alias = walk(country_rows(path))
    got = {r["country"]: (r["nominations"], r["wins"]) for r in jobs.country_medals(spark, path).collect()}
    assert got == {g[0]: (g[1], g[2]) for g in groups}
    got_alias = {r["name"]: (r["country"], r["starts_group"])
                 for r in jobs.country_alias_map(spark, path).collect()}
    assert got_alias == alias


@pytest.mark.parametrize("folder", FOLDERS)
def test_country_timeline_sums_to_medals(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    totals = defaultdict(lambda: [0, 0])
    for r in jobs.country_timeline(spark, path).collect():
        totals[r["country"]][0] += r["nominations"]
        totals[r["country"]][1] += r["wins"]
    medals = {r["country"]: [r["nominations"], r["wins"]] for r in jobs.country_medals(spark, path).collect()}
    assert dict(totals) == medals


def test_token_merge_edge_cases(spark):
    # Made-up names: a shared word, a ';' suffix, an exempt word, an empty token
    # from a double space, and a name matching nothing.
    rows = [("Veloria", 10, 5), ("Republic of Veloria", 3, 1), ("Veloria; A and B, Producers", 1, 1),
            ("German Ostmark", 4, 2), ("Ostmark", 2, 0), ("Kestan  Isles", 1, 0), ("Zzz", 1, 0),
            ("of", 0, 0)]
    df = spark.createDataFrame(rows, "name string, nominations long, wins long")
    got = {r["name"]: (r["country"], r["starts_group"]) for r in merge_groups(df, ["Czech", "German"]).collect()}
    assert got == walk(rows)[1]


def test_token_merge_long_tokens(spark):
    # Made-up names whose tokens are longer than the generated substrings:
    # a long word found inside a longer name, and a long ';' piece.
    rows = [("Greater Supercalifragilisticland", 9, 4), ("Supercalifragilisticland", 5, 2),
            ("Xsupercalifragilisticlandia", 3, 1), ("Old Name; Producers of Great Films", 2, 1),
            ("Producers of Great Films Union", 4, 3), ("Tiny", 1, 0)]
    df = spark.createDataFrame(rows, "name string, nominations long, wins long")
    got = {r["name"]: (r["country"], r["starts_group"]) for r in merge_groups(df, ["Czech", "German"]).collect()}
    assert got == walk(rows)[1]


def union_find_components(links):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = defaultdict(list)
    for node, hub in links:
        parent.setdefault(node, node)
        by_hub[hub].append(node)
    for nodes in by_hub.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    out = {}
    for ms in members.values():
        smallest = min(ms)
        for m in ms:
            out[m] = (smallest, len(ms))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_collaboration_components_match_union_find(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    links = con.execute(f"""
        SELECT x.entity_id, x.nomination_id FROM read_parquet('{path}/nomination_entity.parquet') x
        WHERE x.entity_id IN (SELECT entity_id FROM read_parquet('{path}/entity.parquet'))
          AND x.nomination_id IN (SELECT nomination_id FROM read_parquet('{path}/nomination.parquet'))
    """).fetchall()
    want = union_find_components(links)
    got = {r["entity_id"]: (r["component"], r["size"])
           for r in jobs.collaboration_components(spark, path).collect()}
    assert got == want


def test_collaboration_components_with_hot_node_split(spark, data_root):
    # With the broadcast threshold at 1 byte every join takes the hot-key split.
    path = f"{data_root}/sf0.01"
    con = duckdb.connect()
    links = con.execute(f"""
        SELECT x.entity_id, x.nomination_id FROM read_parquet('{path}/nomination_entity.parquet') x
        WHERE x.entity_id IN (SELECT entity_id FROM read_parquet('{path}/entity.parquet'))
          AND x.nomination_id IN (SELECT nomination_id FROM read_parquet('{path}/nomination.parquet'))
    """).fetchall()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        got = {r["entity_id"]: (r["component"], r["size"])
               for r in jobs.collaboration_components(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert got == union_find_components(links)


def test_components_on_a_long_chain(spark):
    # A path graph needs many propagation rounds without pointer jumping.
    edges = [(f"n{i:04d}", f"h{i}") for i in range(200)] + [(f"n{i + 1:04d}", f"h{i}") for i in range(200)]
    df = spark.createDataFrame(edges, "node string, hub string")
    got = {r["node"]: r["component"] for r in connected_components(df, "node", "hub").collect()}
    assert set(got.values()) == {"n0000"} and len(got) == 201


def edit1(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_one_edit_pairs_match_brute_force(spark):
    # Made-up strings: replacements, insertions, repeats, non-ASCII and empty text.
    words = ["anna", "ana", "anne", "ann", "hanna", "éva", "eva", "evá", "", "a", "b", "ab", "ba",
             "aab", "abb", "zoë", "zoe", "aaa", "aa"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {(r["a"], r["b"]) for r in one_edit_pairs(df, "w").collect()}
    want = {(min(a, b), max(a, b)) for a in words for b in words if a < b and edit1(a, b)}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_nominees_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    exact = dict(con.execute(f"""
        SELECT ce.edition_id, count(DISTINCT x.entity_id)
        FROM read_parquet('{path}/nomination_entity.parquet') x
        JOIN read_parquet('{path}/nomination.parquet') n USING (nomination_id)
        JOIN read_parquet('{path}/category_edition.parquet') ce USING (category_edition_id)
        WHERE ce.edition_id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["edition_id"]: r["approx_entities"] for r in jobs.approx_distinct_nominees(spark, path).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    values = sorted(v for (v,) in con.execute(f"""
        SELECT count(*) FROM read_parquet('{path}/nomination.parquet') n
        WHERE n.film_id IN (SELECT film_id FROM read_parquet('{path}/film.parquet'))
        GROUP BY n.film_id""").fetchall())
    n = len(values)
    got = {r["q"]: r["value"] for r in jobs.nomination_count_quantiles(spark, path).collect()}
    for q in (0.5, 0.9, 0.99):
        target = math.ceil(q * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert got[q] in values[lo - 1:hi], (q, got[q])


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_exact_shares(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    counts = Counter(e for (e,) in con.execute(
        f"SELECT entity_id FROM read_parquet('{path}/nomination_entity.parquet')").fetchall())
    total = sum(counts.values())
    got = {r["entity_id"]: r["share"] for r in jobs.heavy_hitter_entities(spark, path).collect()}
    for e, c in counts.items():
        if c / total > 0.01:
            assert abs(got[e] - c / total) <= 0.001
        if c / total < 0.009:
            assert e not in got


def test_token_merge_matches_the_walk_on_random_names(spark):
    import random
    rng = random.Random(11)
    # Made-up names from a tiny vocabulary, so tokens often occur inside other names.
    words = ["Vel", "Veloria", "Kes", "Kestan", "of", "Republic", "Czech", "German", "Ost", "", "a"]
    for _ in range(12):
        names = set()
        while len(names) < rng.randint(2, 14):
            parts = [rng.choice(words) for _ in range(rng.randint(1, 3))]
            name = " ".join(parts)
            if rng.random() < 0.3:
                name += "; " + rng.choice(words) + " " + rng.choice(words)
            if name.strip():
                names.add(name)
        rows = [(n, rng.randint(0, 4), rng.randint(0, 2)) for n in sorted(names)]
        rows = [(n, noms + wins, wins) for n, noms, wins in rows]
        df = spark.createDataFrame(rows, "name string, nominations long, wins long")
        got = {r["name"]: (r["country"], r["starts_group"])
               for r in merge_groups(df, ["Czech", "German"]).collect()}
        assert got == walk(rows)[1], rows
