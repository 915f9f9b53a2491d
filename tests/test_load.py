"""The set-based load against a literal, row-by-row reading of its rules."""

import pyarrow.parquet as pq
import pytest

from compare import norm
from laurel.plans import load
from laurel.sources.tables import read_sheet


def sequential_entities(rows):
    """Walk the sheet in order, registering entities one position at a time."""
    registered = {}
    order = []
    links = set()
    for r in sorted(rows, key=lambda r: r["sheet_row"]):
        if r["nominees"] is None and r["nominee_ids"] is None:
            continue
        names = [x.strip(" ") for x in r["nominees"].split(",")] if r["nominees"] is not None else None
        ids = [x.strip(" ") for x in r["nominee_ids"].split(",")] if r["nominee_ids"] is not None else None
        if names is None:
            positions = [(None, i) for i in ids]
        else:
            positions = [(n, ids[k] if ids is not None and k < len(ids) else None)
                         for k, n in enumerate(names)]
        nom = r["nom_id"] if r["nom_id"] is not None else f"anw-{r['ceremony']}-{r['sheet_row']}"
        for k, (name, rid) in enumerate(positions):
            if rid in ("?", ""):
                rid = None
            if rid is not None:
                if rid not in registered:
                    registered[rid] = name
                    order.append(rid)
                eid = rid
            else:
                eid = None
                if name is not None:
                    for cand in order:
                        if registered[cand] == name:
                            eid = cand
                            break
                if eid is None:
                    eid = f"nn-{r['ceremony']}-{r['sheet_row']}-{k}"
                    registered[eid] = name
                    order.append(eid)
            links.add((eid, nom))
    return {(k, v) for k, v in registered.items()}, links


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_entities_and_links_match_sequential_rule(spark, data_root, folder):
    path = f"{data_root}/{folder}/award_sheet.parquet"
    rows = pq.read_table(path).to_pylist()
    want_entities, want_links = sequential_entities(rows)
    sheet = read_sheet(spark, path)
    entity, resolved = load.resolve_entities(load.explode_nominees(sheet))
    got_entities = {tuple(norm(x) for x in r) for r in entity.collect()}
    got_links = {tuple(r) for r in load.load_nomination_links(resolved).collect()}
    assert entity.count() == len(want_entities)
    assert got_entities == want_entities
    assert got_links == want_links


def test_numbering_is_consecutive_and_ordered(spark):
    from laurel.operators.numbering import number_rows
    df = spark.range(0, 5000).selectExpr("id * 7 % 5003 AS k").repartition(13)
    got = number_rows(df, ["k"], "n", partitions=6).orderBy("k").collect()
    assert [r["n"] for r in got] == list(range(1, 5001))


def test_numbering_with_adaptive_partitions(spark):
    from laurel.operators.numbering import number_rows
    df = spark.range(0, 3000).selectExpr("id * 11 % 3001 AS k").repartition(9)
    got = number_rows(df, ["k"], "n").orderBy("k").collect()
    assert [r["n"] for r in got] == list(range(1, 3001))


def test_csv_sheet_round_trip(spark, data_root, tmp_path):
    from laurel.sources.tables import read_sheet_csv
    sheet = read_sheet(spark, f"{data_root}/odd/award_sheet.parquet")
    out = str(tmp_path / "sheet_csv")
    (sheet.write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out))
    back = read_sheet_csv(spark, out)
    assert back.count() == sheet.count()
    assert back.exceptAll(sheet).count() == 0 and sheet.exceptAll(back).count() == 0


def random_sheet(rng, n_rows):
    """Made-up sheet rows: few names and ids, so names repeat with and without ids."""
    names = ["Ann Lee", "Bo Ray", "Cy Lo", "Dee", "Ann Lee ", "ÉVA Ö"]
    ids = ["nm1", "nm2", "co1", "nm3", "?", ""]
    rows = []
    for r in range(n_rows):
        k = rng.randint(1, 3)
        picked = [rng.choice(names) for _ in range(k)]
        idl = [rng.choice(ids) for _ in range(k + rng.choice([-1, 0, 0, 1]))]
        nominees = None if rng.random() < 0.1 else ", ".join(picked)
        nominee_ids = None if rng.random() < 0.15 else ",".join(idl)
        rows.append((r * 3, rng.randint(1, 3), "2001", "C", "CAT", "CAT",
                     None if rng.random() < 0.2 else f"an{rng.randint(1, n_rows)}",
                     None, None, None, nominees, nominee_ids, None, None, None, None, None))
    return rows


def test_random_sheets_match_the_sequential_rule_and_batches(spark, tmp_path):
    import random

    from pyspark.sql import functions as F

    from laurel.plans import incremental
    from laurel.sources.schema import SHEET
    rng = random.Random(5)
    for trial in range(3):
        rows = random_sheet(rng, rng.randint(5, 40))
        sheet = spark.createDataFrame(rows, SHEET)
        dicts = [dict(zip(SHEET.fieldNames(), r)) for r in rows]
        want_entities, want_links = sequential_entities(dicts)
        entity, resolved = load.resolve_entities(load.explode_nominees(sheet))
        assert {tuple(r) for r in entity.collect()} == want_entities
        assert {tuple(r) for r in load.load_nomination_links(resolved).collect()} == want_links
        root = str(tmp_path / f"store{trial}")
        cuts = sorted(rng.sample(range(len(rows) * 3), 2))
        for b, (lo, hi) in enumerate([(-1, cuts[0]), (cuts[0], cuts[1]), (cuts[1], 10 ** 6)], 1):
            incremental.merge_batch(spark, root, sheet.where((F.col("sheet_row") > lo)
                                                             & (F.col("sheet_row") <= hi)), b)
        full = load.normalise(sheet).tables()
        got = incremental.read_tables(spark, root)
        for name, df in full.items():
            assert got[name].exceptAll(df).count() == 0 and df.exceptAll(got[name]).count() == 0, name
