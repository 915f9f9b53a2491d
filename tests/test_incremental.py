"""Incremental merges and the streaming catalogue load equal one full load."""

import pytest
from pyspark.sql import functions as F

from laurel.plans import incremental, load
from laurel.sources.tables import Catalogue, read_sheet
from laurel.streaming import catalogue_load, entity_wins


def assert_same_tables(spark, root, sheet):
    full = load.normalise(sheet).tables()
    got = incremental.read_tables(spark, root)
    for name, want in full.items():
        a = got[name]
        assert a.count() == want.count(), name
        assert a.exceptAll(want).count() == 0 and want.exceptAll(a).count() == 0, name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_batches_equal_full_load_and_rerun_is_a_no_op(spark, data_root, folder, tmp_path):
    sheet = read_sheet(spark, f"{data_root}/{folder}/award_sheet.parquet")
    root = str(tmp_path / "store")
    incremental.incremental_catalogue_merge(spark, sheet, root)
    assert_same_tables(spark, root, sheet)
    before = incremental.table_counts(spark, root).collect()
    cut = sheet.agg(F.percentile_approx("sheet_row", 0.5, 10000)).first()[0]
    assert incremental.merge_batch(spark, root, sheet.where(F.col("sheet_row") > cut), 2) is False
    assert incremental.table_counts(spark, root).collect() == before


def test_many_small_batches_equal_full_load(spark, data_root, tmp_path):
    sheet = read_sheet(spark, f"{data_root}/sf0.001/award_sheet.parquet")
    root = str(tmp_path / "store")
    bounds = [-1, 50, 51, 200, 420, 10**9]
    for i in range(len(bounds) - 1):
        part = sheet.where((F.col("sheet_row") > bounds[i]) & (F.col("sheet_row") <= bounds[i + 1]))
        incremental.merge_batch(spark, root, part, i + 1)
    assert_same_tables(spark, root, sheet)


# Made up for the tests: rows with missing keys and names, a sheet row that comes twice, a film without a title.
ODD_ROWS = [
    (1, 1, "1901", "A", "Best", "BEST", "n1", "Film", "f1", "x", "Ann,Bob", "nm1,?"),
    (1, 1, "1901", "A", "Best", "BEST", "n1", "Film", "f1", "x", "Ann,Bob", "nm1,?"),
    (2, None, None, None, None, None, None, None, "f2", None, None, None),
    (3, 2, "1902", "A", None, "BEST", "n2", "Two", "f2", "y", "Bob", None),
    (4, 2, "1902", "A", None, "BEST", "n1", None, None, None, ",Cid", "?"),
    (5, None, None, None, None, None, None, None, "f2", None, None, "nm1,nm2"),
    (6, 3, "1902", "B", "Best", "BEST", "n2", "Film", "f1", "z", "Bob,Cid,Eve", "nm3,?,?,?"),
    (7, 2, "1903", "A", "Best", "BEST", "n7", "New", "f7", "z", "Cid,Fay", None),
]


def odd_sheet(spark):
    from laurel.sources.schema import SHEET
    names = ["sheet_row", "ceremony", "year", "class", "canonical_category", "category", "nom_id", "film", "film_id",
             "name", "nominees", "nominee_ids"]
    return spark.createDataFrame([dict(zip(names, row, strict=True)) for row in ODD_ROWS], SHEET)


def test_odd_rows_merge_like_one_full_load(spark, tmp_path):
    sheet, root = odd_sheet(spark), str(tmp_path / "store")
    for batch, rows in enumerate(["sheet_row = 1", "sheet_row between 2 and 5", "sheet_row > 5"], 1):
        incremental.merge_batch(spark, root, sheet.where(rows), batch)
    assert {name: sorted(map(str, df.collect())) for name, df in incremental.read_tables(spark, root).items()} == {
        name: sorted(map(str, df.collect())) for name, df in load.normalise(sheet).tables().items()}


def test_a_merge_reads_the_batch_log_twice_and_keeps_what_its_tables_share(spark, tmp_path, monkeypatch):
    from laurel.sources import batches
    from laurel.sources.schema import LOADED
    sheet, root, reads = odd_sheet(spark), str(tmp_path / "store"), []
    log = batches._log
    monkeypatch.setattr(batches, "_log", lambda *a: reads.append(a) or log(*a))
    incremental.merge_batch(spark, root, sheet.where("sheet_row <= 3"), 1)
    assert len(reads) == 2  # for the batch's number and for the stored tables
    new = incremental._new_rows(sheet.where("sheet_row > 3"),
                                batches.read_all(spark, root, {**LOADED, **incremental.STATE}))
    for name in ("entity", "_entity_reg", "_ceremony_first", "_ce_keys", "category_edition"):
        assert "InMemoryRelation" in new[name]._jdf.queryExecution().withCachedData().toString(), name


def stage(df, order, folder, cuts, prefix="piece"):
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col(order) > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col(order) <= bounds[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/{prefix}={i:04d}")


def test_stream_catalogue_load_equals_full_load_and_resumes(spark, data_root, tmp_path):
    sheet = read_sheet(spark, f"{data_root}/sf0.001/award_sheet.parquet")
    src, root, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    stage(sheet.where("sheet_row <= 300"), "sheet_row", src, [100, 200])
    catalogue_load.run_to_end(spark, f"{src}/*", root, ckpt)
    # New rows arrive after a stop: the restarted stream merges only those.
    stage(sheet.where("sheet_row > 300"), "sheet_row", src, [500], prefix="later")
    catalogue_load.run_to_end(spark, f"{src}/*", root, ckpt)
    assert_same_tables(spark, root, sheet)


def test_stream_entity_wins_equals_batch_counts(spark, data_root, tmp_path):
    from laurel.plans.analytics import entity_scores
    folder = f"{data_root}/sf0.001"
    cat = Catalogue.read(spark, folder)
    links = cat.nomination_entity.withColumn("k", F.xxhash64("nomination_id", "entity_id"))
    src = str(tmp_path / "links")
    stage(links, "k", src, [-(2 ** 62), 0, 2 ** 62])
    got = entity_wins.run_to_end(spark, f"{src}/*", cat, str(tmp_path / "counts"), str(tmp_path / "ckpt"))
    want = entity_scores(cat).select("entity_id", "nominations", "wins")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_interrupted_attempt_is_never_read(spark, data_root, tmp_path):
    from laurel.sources import batches
    from laurel.sources.schema import LOADED
    sheet = read_sheet(spark, f"{data_root}/sf0.001/award_sheet.parquet")
    root = str(tmp_path / "store")
    incremental.merge_batch(spark, root, sheet.where("sheet_row <= 300"), 1)
    before = incremental.table_counts(spark, root).collect()
    # A try at batch 2 that stopped before its end: rows written, but not finished.
    partial = incremental._new_rows(sheet.where("sheet_row > 300"),
                                    {name: batches.read(spark, root, name, schema)
                                     for name, schema in {**LOADED, **incremental.STATE}.items()})
    batches.write(partial, root, batches.begin(spark, root, 2))
    assert incremental.table_counts(spark, root).collect() == before
    assert incremental.merge_batch(spark, root, sheet.where("sheet_row > 300"), 2) is True
    assert_same_tables(spark, root, sheet)


def test_entity_counts_batch_rerun_counts_nothing_twice(spark, data_root, tmp_path):
    from laurel.plans.analytics import entity_scores
    cat = Catalogue.read(spark, f"{data_root}/odd")
    root = str(tmp_path / "counts")
    links = cat.nomination_entity.withColumn("k", F.xxhash64("nomination_id", "entity_id"))
    first, second = links.where("k < 0").drop("k"), links.where("k >= 0").drop("k")
    assert entity_wins.add_batch(spark, first, cat, root, 1) is True
    assert entity_wins.add_batch(spark, second, cat, root, 2) is True
    assert entity_wins.add_batch(spark, second, cat, root, 2) is False
    got = entity_wins.current_counts(spark, root)
    want = entity_scores(cat).select("entity_id", "nominations", "wins")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_entity_count_snapshots_bound_what_is_read(spark, data_root, tmp_path):
    from laurel.plans.analytics import entity_scores
    from laurel.sources import batches
    cat = Catalogue.read(spark, f"{data_root}/sf0.001")
    root = str(tmp_path / "counts")
    links = cat.nomination_entity.withColumn("k", F.abs(F.xxhash64("nomination_id", "entity_id")) % 5)
    for i in range(5):
        entity_wins.add_batch(spark, links.where(F.col("k") == i).drop("k"), cat, root, i + 1,
                              snapshot_every=2)
    assert batches.last_snapshot(spark, root) == 4
    got = entity_wins.current_counts(spark, root)
    want = entity_scores(cat).select("entity_id", "nominations", "wins")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    read = batches.read(spark, root, "counts", entity_wins.COUNTS, with_batch=True)
    assert read.agg(F.min("batch")).first()[0] == 4


def test_a_new_checkpoint_on_a_filled_store_loses_nothing(spark, data_root, tmp_path):
    from laurel.plans.analytics import entity_scores
    sheet = read_sheet(spark, f"{data_root}/sf0.001/award_sheet.parquet")
    cat = Catalogue.read(spark, f"{data_root}/sf0.001")
    links = cat.nomination_entity.withColumn("k", F.xxhash64("nomination_id", "entity_id"))
    store, counts = str(tmp_path / "store"), str(tmp_path / "counts")
    rows = {"first": sheet.where("sheet_row <= 300"), "second": sheet.where("sheet_row > 300")}
    shares = {"first": links.where("k < 0"), "second": links.where("k >= 0")}
    for name in ("first", "second"):
        stage(rows[name], "sheet_row", str(tmp_path / f"rows-{name}"), [])
        stage(shares[name], "k", str(tmp_path / f"links-{name}"), [])
        for _ in range(2):  # the second run restarts the stream and finds nothing new
            catalogue_load.run_to_end(spark, str(tmp_path / f"rows-{name}/*"), store, str(tmp_path / f"c-{name}"))
            got = entity_wins.run_to_end(spark, str(tmp_path / f"links-{name}/*"), cat, counts, str(tmp_path / f"d-{name}"))
    assert_same_tables(spark, store, sheet)
    want = entity_scores(cat).select("entity_id", "nominations", "wins")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_an_epoch_keeps_its_number_and_another_stream_gets_the_next(spark, tmp_path):
    from laurel.sources import batches
    root, rows = str(tmp_path), spark.createDataFrame([("a",), ("b",)], "k string")
    assert batches.begin(spark, root, "a-b-0") == 1 == batches.begin(spark, root, "a-b-0")
    batches.write({"t": rows}, root, 1)
    assert batches.read(spark, root, "t", rows.schema).count() == 0
    assert batches.begin(spark, root, "c-d-0") == 2
    batches.write({"t": rows}, root, 2)
    batches.finish(spark, root, 2, "c-d-0")
    # The first batch stays hidden until its own stream has repeated and finished it.
    assert batches.read(spark, root, "t", rows.schema).count() == 2
    assert batches.begin(spark, root, "a-b-0") == 1
    batches.write({"t": rows.limit(1)}, root, 1)
    batches.finish(spark, root, 1, "a-b-0")
    assert batches.read(spark, root, "t", rows.schema).count() == 3
    assert batches.begin(spark, root, "a-b-0") is None and batches.begin(spark, root, "c-d-1") == 3
