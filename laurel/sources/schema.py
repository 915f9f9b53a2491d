"""Declared schemas of the award sheet and the catalogue tables.

Reading with a declared schema keeps a load independent of whatever a file
happens to infer, and makes a mismatch fail at the scan, not deep in a plan.
"""

from pyspark.sql import types as T

# The raw wide sheet as a load receives it: one row per nomination as entered.
SHEET = T.StructType([
    T.StructField("sheet_row", T.LongType()),
    T.StructField("ceremony", T.IntegerType()),
    T.StructField("year", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("canonical_category", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("nom_id", T.StringType()),
    T.StructField("film", T.StringType()),
    T.StructField("film_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nominees", T.StringType()),
    T.StructField("nominee_ids", T.StringType()),
    T.StructField("winner", T.DoubleType()),
    T.StructField("detail", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("citation", T.StringType()),
    T.StructField("multifilm_nomination", T.DoubleType()),
])

# The stored catalogue as an earlier load wrote it: text sentinels ('nan'
# for missing, '1.0' for true) and unchecked references.
STORED = {
    "edition": T.StructType([
        T.StructField("edition_id", T.IntegerType()),
        T.StructField("year", T.StringType()),
    ]),
    "category": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("canonical", T.StringType()),
        T.StructField("class", T.StringType()),
    ]),
    "category_edition": T.StructType([
        T.StructField("category_edition_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("edition_id", T.IntegerType()),
    ]),
    "film": T.StructType([
        T.StructField("film_id", T.StringType()),
        T.StructField("title", T.StringType()),
    ]),
    "entity": T.StructType([
        T.StructField("entity_id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
    "nomination": T.StructType([
        T.StructField("nomination_id", T.StringType()),
        T.StructField("category_edition_id", T.LongType()),
        T.StructField("film_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("won", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("citation", T.StringType()),
        T.StructField("multi_film", T.StringType()),
    ]),
    "nomination_entity": T.StructType([
        T.StructField("entity_id", T.StringType()),
        T.StructField("nomination_id", T.StringType()),
    ]),
}

# Reference data: from ``edition_id`` on, the state ``former_name`` is called ``current_name``.
COUNTRY_RENAMES = T.StructType([
    T.StructField("rename_id", T.LongType()),
    T.StructField("former_name", T.StringType()),
    T.StructField("current_name", T.StringType()),
    T.StructField("edition_id", T.IntegerType()),
])

# The catalogue as laurel's own load writes it: real NULLs and booleans.
LOADED = {
    "edition": STORED["edition"],
    "category": STORED["category"],
    "category_edition": STORED["category_edition"],
    "work": T.StructType([
        T.StructField("work_id", T.StringType()),
        T.StructField("title", T.StringType()),
    ]),
    "entity": STORED["entity"],
    "nomination": T.StructType([
        T.StructField("nomination_id", T.StringType()),
        T.StructField("category_edition_id", T.LongType()),
        T.StructField("work_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("won", T.BooleanType()),
        T.StructField("note", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("citation", T.StringType()),
        T.StructField("multi_work", T.BooleanType()),
    ]),
    "nomination_entity": STORED["nomination_entity"],
    "rejects": T.StructType([
        T.StructField("sheet_row", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]),
}

# Table names in the order a load writes them.
LOADED_TABLES = ["edition", "category", "category_edition", "work", "entity",
                 "nomination", "nomination_entity", "rejects"]
