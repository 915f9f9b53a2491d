"""Column expressions and small plans on rows built by the tests."""



from laurel.functions.sentinels import is_present, is_true, present
from laurel.plans import rankings
from laurel.sources.schema import STORED
from laurel.sources.tables import Catalogue


def test_sentinels(spark):
    df = spark.createDataFrame([("nan",), ("NaN",), (" nan",), (None,), ("1.0",), ("x",)], "v string")
    rows = df.select(present("v"), is_present("v"), is_true("v")).collect()
    assert [tuple(r) for r in rows] == [
        (None, False, False), ("NaN", True, False), (" nan", True, False), (None, False, False),
        ("1.0", True, True), ("x", True, False)]


def tiny_catalogue(spark, **tables):
    frames = {name: spark.createDataFrame(tables.get(name, []), STORED[name]) for name in STORED}
    return Catalogue(**frames)


def test_rate_rounds_halves_away_from_zero(spark):
    # Made-up entities: 5 wins of 8 (62.5 -> 63) and 1 win of 3 (33.3 -> 33).
    noms = [(f"n{i}", 1, "tt1", "x", "1.0" if i < 5 else "nan", "nan", "nan", "nan", "nan")
            for i in range(8)]
    noms += [(f"m{i}", 1, "tt1", "x", "1.0" if i < 1 else "nan", "nan", "nan", "nan", "nan")
             for i in range(3)]
    links = [("nm1", f"n{i}") for i in range(8)] + [("nm2", f"m{i}") for i in range(3)]
    cat = tiny_catalogue(spark, nomination=noms, nomination_entity=links,
                         entity=[("nm1", "Ann Lee"), ("nm2", "nan")])
    got = {r["entity_id"]: (r["name"], r["rate"]) for r in rankings.win_rate(cat).collect()}
    assert got == {"nm1": ("Ann Lee", 63.0), "nm2": (None, 33.0)}


def test_common_first_names_drop_doctors_and_company_words(spark):
    # Made-up names: doctor prefixes, leading blanks, non-ASCII, a company whose first word is excluded.
    ents = [("nm1", "Dr. Ann Lee"), ("nm2", "DR. ann Roe"), ("nm3", "  Éva Ö"), ("nm4", "éva Kim"),
            ("co1", "Acme Films"), ("nm5", "acme Jones"), ("CO9", "Bolt Media"), ("nm6", "Cher"),
            ("nm7", "nan"), ("nm8", None), ("nm9", "   ")]
    cat = tiny_catalogue(spark, entity=ents)
    got = {r["first_name"]: r["n"] for r in rankings.common_first_names(cat).collect()}
    assert got == {"ann": 2, "éva": 2, "cher": 1}


def test_key_sets_are_unions_of_single_keys(spark, data_root):
    from laurel.plans import catalog
    cat = Catalogue.read(spark, f"{data_root}/sf0.01")
    ids = [e for (e,) in cat.edition.select("edition_id").orderBy("edition_id").limit(3).collect()]
    both = catalog.edition_winners(cat, ids)
    one_by_one = None
    for i in ids:
        part = catalog.edition_winners(cat, i)
        one_by_one = part if one_by_one is None else one_by_one.unionByName(part)
    keys = spark.createDataFrame([(i,) for i in ids], "edition_id int")
    via_frame = catalog.edition_winners(cat, keys)
    for other in (one_by_one, via_frame):
        assert both.exceptAll(other).count() == 0 and other.exceptAll(both).count() == 0


def test_sql_views_with_bound_parameters(spark, data_root):
    from laurel.plans import rankings as r
    from laurel.sources import views
    cat = Catalogue.read(spark, f"{data_root}/sf0.01")
    views.register(spark, cat, prefix="t_")
    got = spark.sql(
        "SELECT e.name, e.entity_id, n.nomination_id, ce.edition_id FROM t_entity e "
        "JOIN t_nomination_entity l USING (entity_id) JOIN t_nomination n USING (nomination_id) "
        "JOIN t_category_edition ce USING (category_edition_id) JOIN t_edition ed USING (edition_id) "
        "WHERE lower(e.name) LIKE :pattern AND ce.edition_id BETWEEN :lo AND :hi",
        args={"pattern": "%smith%", "lo": 20, "hi": 35})
    want = r.name_search(cat).select("name", "entity_id", "nomination_id", "edition_id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
