"""Readers for the award sheet and the stored catalogue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from laurel.sources.schema import COUNTRY_RENAMES, SHEET, STORED


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(STORED[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_country_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reference table of renamed states."""
    return spark.read.schema(COUNTRY_RENAMES).parquet(f"{data_dir.rstrip('/')}/country_renames.parquet")


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read an award sheet (Parquet) with the declared sheet schema."""
    return spark.read.schema(SHEET).parquet(path)


def read_sheet_csv(spark: SparkSession, path: str, schema=SHEET, empty_texts: bool = False) -> DataFrame:
    """Read an award sheet exported as CSV with a header row.

    Quoted fields may span lines; blanks at either end of a value are kept,
    since they are part of the data (a year text with a trailing blank is
    a different year text). An empty field is missing; so is a quoted empty
    one, unless ``empty_texts``. Since a line break can be part of a value, each
    file is read by one task: export large sheets as several files.
    """
    return (spark.read.schema(schema).option("header", True)
            .option("multiLine", True).option("escape", '"').option("nullValue", "\0" if empty_texts else "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


@dataclass(frozen=True)
class Catalogue:
    """The seven stored catalogue tables as lazy DataFrames."""

    edition: DataFrame
    category: DataFrame
    category_edition: DataFrame
    film: DataFrame
    entity: DataFrame
    nomination: DataFrame
    nomination_entity: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalogue":
        return cls(**{name: read_table(spark, data_dir, name) for name in STORED})
