"""The catalogue as SQL views, for questions asked in SQL.

``register`` creates temporary views named after the stored tables, with
the text sentinels decoded (``nomination`` gets ``display_name``, a
boolean ``won`` and so on). Parameters bind by name, which keeps values
out of the statement text:

    register(spark, cat)
    spark.sql("SELECT e.name, n.nomination_id FROM entity e "
              "JOIN nomination_entity l USING (entity_id) "
              "JOIN nomination n USING (nomination_id) "
              "WHERE e.name ILIKE :pattern", args={"pattern": "%smith%"})
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from laurel.plans.common import entities, nominations
from laurel.sources.tables import Catalogue


def register(spark: SparkSession, cat: Catalogue, prefix: str = "") -> list[str]:
    """Create the views; returns their names."""
    frames = {
        "edition": cat.edition,
        "category": cat.category,
        "category_edition": cat.category_edition,
        "film": cat.film,
        "entity": entities(cat),
        "nomination": nominations(cat),
        "nomination_entity": cat.nomination_entity,
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in frames]
