"""Rows that stay where a key needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from laurel.session import work_dir


class Buckets:
    """Rows written once in buckets by ``key``: joins on it shuffle only the other side.

    For tables of few, large rows. ``DealtRows`` also spreads keys with very many rows.
    """

    def __init__(self, rows: DataFrame, key: str, name: str) -> None:
        spark = rows.sparkSession
        folder = work_dir(spark, name, fresh=True)
        self.table = f"{name}_{folder.rsplit('/', 1)[1]}"
        (rows.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).sortBy(key)
         .option("path", f"{folder}/table").saveAsTable(self.table))
        self.rows = spark.table(self.table)

    def forget(self) -> None:
        """Take the table's name out of the session's catalog; its files stay."""
        self.rows.sparkSession.sql(f"DROP TABLE {self.table}")
