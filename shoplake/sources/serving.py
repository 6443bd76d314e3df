"""The relational serving table that analysts and the chat page query.

Connection settings come from the environment, never from code:

* ``SHOPLAKE_SERVING_URL``       JDBC URL, e.g. ``jdbc:postgresql://host:5432/db``
* ``SHOPLAKE_SERVING_USER``      user name
* ``SHOPLAKE_SERVING_PASSWORD``  password
* ``SHOPLAKE_SERVING_DRIVER``    JDBC driver class, e.g. ``org.postgresql.Driver``

Without a URL the table is kept in Spark's catalog as an external Parquet
table at a folder the caller names, so the same SQL runs through Spark.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shoplake.schema import SERVING_TABLE

ENV_PREFIX = "SHOPLAKE_SERVING_"


@dataclass
class ServingTarget:
    """Where the serving table lives: a JDBC database or a catalog folder."""

    table: str = SERVING_TABLE
    url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    catalog_path: str | None = None

    @property
    def catalog_name(self) -> str:
        """Qualified catalog name, so a temporary view of the same name never shadows it."""
        return self.table if "." in self.table else f"spark_catalog.default.{self.table}"

    @classmethod
    def from_env(cls, table: str = SERVING_TABLE, catalog_path: str | None = None,
                 environ: dict[str, str] | None = None) -> "ServingTarget":
        env = os.environ if environ is None else environ
        props = {}
        for key, prop in (("USER", "user"), ("PASSWORD", "password"), ("DRIVER", "driver")):
            value = env.get(ENV_PREFIX + key)
            if value:
                props[prop] = value
        return cls(table=table, url=env.get(ENV_PREFIX + "URL"), properties=props,
                   catalog_path=catalog_path)


def export_serving(gold_day: DataFrame, target: ServingTarget, writers: int = 8) -> None:
    """Replace the serving table with one day of Gold, without the date.

    Overwrite with ``truncate`` keeps the table definition and replaces its
    rows, so exporting the same day twice gives the same table.  Gold is
    written to Parquet before this runs; the export can be repeated on its
    own.  ``writers`` bounds the number of parallel database connections.
    """
    rows = gold_day.drop("processing_date") if "processing_date" in gold_day.columns else gold_day
    if target.url:
        (rows.coalesce(writers).write.mode("overwrite").option("truncate", "true")
         .jdbc(target.url, target.table, properties=target.properties))
        return
    if not target.catalog_path:
        raise ValueError("no SHOPLAKE_SERVING_URL set and no catalog folder given")
    (rows.write.mode("overwrite").option("path", target.catalog_path)
     .saveAsTable(target.catalog_name))


def scan_serving(spark: SparkSession, target: ServingTarget, partition_column: str = "product_id",
                 num_partitions: int = 8) -> DataFrame:
    """Read the serving table back, in parallel over ranges of ``partition_column``.

    For JDBC the bounds come from one ``min``/``max`` query pushed to the
    database; each of ``num_partitions`` tasks then reads one range.
    """
    if not target.url:
        return spark.table(target.catalog_name)
    bounds = (spark.read.jdbc(
        target.url,
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
        f"FROM {target.table}) b", properties=target.properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(target.url, target.table, properties=target.properties)
    return spark.read.jdbc(target.url, target.table, column=partition_column,
                           lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=num_partitions, properties=target.properties)
