"""laurel: an awards-catalogue analytics engine on Apache Spark.

The package loads a wide, denormalised award sheet into a seven-table
catalogue (editions, categories, category editions, works, entities,
nominations and who shares them) and answers listing, detail, ranking
and analytics questions over that catalogue. Every question is a lazy
Spark DataFrame built from native Spark expressions, so Catalyst can prune
columns, push filters into the Parquet scans and pick join strategies.

Subpackages:

* ``laurel.sources``   - table schemas, readers and the versioned catalogue store
* ``laurel.functions`` - column expressions (sentinels, ordinals, name parsing)
* ``laurel.operators`` - reusable operators (keep-first, numbering, top-k,
  connected components, one-edit pairs, the country merge walk, streaks)
* ``laurel.plans``     - the questions themselves, grouped by theme
* ``laurel.streaming`` - Structured Streaming jobs
* ``laurel.jobs``      - one ``(spark, data_dir)`` entry point per question
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
