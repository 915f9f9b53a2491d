"""Checks of the sheet and the stored catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.sentinels import double_missing, is_present, is_true, present
from laurel.plans.load import first_nomination_rows
from laurel.sources.schema import SHEET
from laurel.sources.tables import Catalogue

DOUBLE_COLUMNS = ("winner", "multifilm_nomination")


def decode_sentinels(cat: Catalogue) -> DataFrame:
    """The stored nominations with 'nan' made NULL and '1.0' flags made booleans."""
    n = cat.nomination
    return n.select("nomination_id", "category_edition_id",
                    present("film_id").alias("work_id"), present("name").alias("display_name"),
                    is_true("won").alias("won"), present("note").alias("note"),
                    present("detail").alias("detail"), present("citation").alias("citation"),
                    is_true("multi_film").alias("multi_work"))


def sheet_profile(sheet: DataFrame) -> DataFrame:
    """Per sheet column: rows, missing values and distinct non-missing values.

    The sheet is unpivoted to (column, value) once; distinct values are
    counted by grouping on (column, value), which Spark pre-aggregates per
    task, so no column's values ever gather in one task.
    """
    columns = [f.name for f in SHEET.fields]
    cells = []
    for c in columns:
        missing = double_missing(c) if c in DOUBLE_COLUMNS else F.col(c).isNull()
        cells.append(F.struct(F.lit(c).alias("column_name"),
                              F.when(~missing, F.col(c).cast("string")).alias("value")))
    long = sheet.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("column_name")
            .agg(F.sum("n").alias("total_rows"),
                 F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
                 .alias("missing"),
                 F.count("value").alias("distinct_values")))


def drop_repeated_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Keep the earliest copy of rows equal in every column but sheet_row.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, exactly
    the notion of a repeat here; the minimum is pre-aggregated per task.
    """
    others = [f.name for f in SHEET.fields if f.name != "sheet_row"]
    return (sheet.groupBy(*others).agg(F.min("sheet_row").alias("sheet_row"))
            .select(*[f.name for f in SHEET.fields]))


def _pieces(c: str) -> Column:
    return F.transform(F.split(c, ",", -1), lambda x: F.trim(x))


def _valid_id_piece(x: Column) -> Column:
    low = F.lower(x)
    return (x == "?") | low.startswith("nm") | low.startswith("co") | low.startswith("nn")


def _problems() -> Column:
    """Names of the value rules that a sheet row breaks."""
    rules = {
        "bad_year": ~F.coalesce(F.col("year").rlike("^[0-9]{4}"), F.lit(False)),
        "bad_winner": ~(double_missing("winner") | (F.col("winner") == 1.0)),
        "bad_multi": ~(double_missing("multifilm_nomination")
                       | (F.col("multifilm_nomination") == 1.0)),
        "film_without_id": F.col("film").isNotNull() & F.col("film_id").isNull(),
        "id_without_film": F.col("film").isNull() & F.col("film_id").isNotNull(),
        "bad_nominee_id": F.coalesce(F.exists(_pieces("nominee_ids"), lambda x: ~_valid_id_piece(x)),
                                     F.lit(False)),
        "empty_nominee": F.coalesce(F.exists(_pieces("nominees"), lambda x: x == ""),
                                    F.lit(False)),
    }
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))


def validate_sheet(sheet: DataFrame) -> DataFrame:
    """One row per (sheet_row, problem) for every value rule a row breaks."""
    return sheet.select("sheet_row", F.explode(_problems()).alias("problem"))


def split_valid_rows(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(offending rows unchanged, rows breaking no rule) for quarantine before a load."""
    sound = F.size(_problems()) == 0
    return sheet.where(~sound), sheet.where(sound)


def catalogue_integrity_check(cat: Catalogue) -> DataFrame:
    """Every dangling reference of the stored catalogue with how many rows carry it.

    Each source column is counted per value first (partial aggregate),
    then anti-joined with the referenced keys: one row per distinct value
    meets the join, however often a value repeats.
    """
    checks = [
        ("nomination", "category_edition_id", cat.nomination, cat.category_edition, "category_edition_id"),
        ("nomination", "film_id", cat.nomination, cat.film, "film_id"),
        ("nomination_entity", "entity_id", cat.nomination_entity, cat.entity, "entity_id"),
        ("nomination_entity", "nomination_id", cat.nomination_entity, cat.nomination, "nomination_id"),
        ("category_edition", "category_id", cat.category_edition, cat.category, "category_id"),
        ("category_edition", "edition_id", cat.category_edition, cat.edition, "edition_id"),
    ]
    out = None
    for table, column, source, target, key in checks:
        values = (source.select(F.col(column).cast("string").alias("v"))
                  .where(is_present("v"))
                  .groupBy("v").agg(F.count(F.lit(1)).alias("row_count")))
        keys = target.select(F.col(key).cast("string").alias("v")).where(F.col("v").isNotNull())
        missing = (values.join(keys, "v", "left_anti")
                   .select(F.lit(table).alias("source_table"), F.lit(column).alias("source_column"),
                           F.col("v").alias("missing_value"), "row_count"))
        out = missing if out is None else out.unionByName(missing)
    return out


def sheet_catalogue_changes(sheet: DataFrame, cat: Catalogue) -> DataFrame:
    """Classify each nomination the sheet would load as new, changed or unchanged."""
    incoming = first_nomination_rows(sheet)
    stored = decode_sentinels(cat)
    compared = ["work_id", "display_name", "won", "note", "detail", "citation", "multi_work"]
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"i.{c}").eqNullSafe(F.col(f"s.{c}"))
    return (incoming.alias("i")
            .join(stored.alias("s"), F.col("i.nomination_id") == F.col("s.nomination_id"), "left")
            .select(F.col("i.nomination_id").alias("nomination_id"),
                    F.when(F.col("s.nomination_id").isNull(), F.lit("new"))
                    .when(same, F.lit("unchanged")).otherwise(F.lit("changed")).alias("change")))
