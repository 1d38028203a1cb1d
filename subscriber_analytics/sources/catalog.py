"""Table storage in the session catalog: overwrite, read, drop and describe tables.

Each write of a table goes to a new folder under a shared root (the session warehouse by
default), and the catalog table then points there. Results handed out earlier keep reading the
folder they were made from, so replacing a table never breaks them; folders of earlier writes can
be removed once no job reads them any more. Parquet is the default format; any format Spark can
write (for example Delta, when its package is installed) can be named instead.
"""

from __future__ import annotations

import datetime
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.session import file_system, join_path, warehouse_dir

GOLD_DATABASE = "telecom_gold"
DROPPED = "-dropped"
# Of Parquet files; it packs tighter than Spark's default.
COMPRESSION = "zstd"


class TableStore:
    """Catalog tables at explicit, predictable locations under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 database: str | None = None):
        self.spark = spark
        self.root = root or warehouse_dir(spark)
        self.fmt = fmt
        self.database = database or spark.catalog.currentDatabase()

    def qualified(self, name: str, database: str | None = None) -> str:
        """Database-qualified name, so a temporary view of the same name never shadows it."""
        return f"{database or self.database}.{name}"

    def path(self, name: str, database: str | None = None) -> str:
        """The folder that holds one folder for each write of the table."""
        return join_path(self.root, f"{database or self.database}.db", name)

    def _new_version(self) -> str:
        """A folder name that no other run uses and that sorts after all earlier ones."""
        return f"write-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _versions(self, name: str, database: str | None) -> list[str]:
        """The names of a table's complete writes and drops, newest first."""
        files, folder = file_system(self.spark, self.path(name, database))
        found = sorted((s.getPath().getName() for s in files.listStatus(folder)), reverse=True) \
            if files.exists(folder) else []
        return [version for version in found if version.startswith("write-") and (
            version.endswith(DROPPED) or any(
                files.exists(file_system(self.spark, join_path(
                    self.path(name, database), version, mark))[1])
                for mark in ("_SUCCESS", "_delta_log")))]

    def _latest(self, name: str, database: str | None) -> str | None:
        """The folder of the last complete write, None if there is none or it was dropped."""
        found = self._versions(name, database)
        return join_path(self.path(name, database), found[0]) \
            if found and not found[0].endswith(DROPPED) else None

    def superseded(self, name: str, age: datetime.timedelta,
                   database: str | None = None) -> list[str]:
        """Folders of writes that a later write or drop, begun at least ``age`` ago, replaced.

        No new job reads them. They can be removed by whoever runs the storage, once no job that
        started before the replacement is left; the library removes none.
        """
        until = time.time_ns() - int(age.total_seconds() * 1e9)
        found = self._versions(name, database)
        old = [version for version in found if int(version.split("-")[1]) <= until]
        return [join_path(self.path(name, database), version) for version in old[1:]]

    def create_database(self, database: str) -> None:
        """Create a namespace if absent (idempotent)."""
        location = join_path(self.root, f"{database}.db")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")

    def overwrite(self, df: DataFrame, name: str, database: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
        """Create or fully replace a table; returns the table as stored."""
        if database:
            self.create_database(database)
        writer = (df.write.mode("overwrite").format(self.fmt)
                  .option("path", join_path(self.path(name, database), self._new_version())))
        if self.fmt == "parquet":
            writer = writer.option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(name, database))
        return self.read(name, database)

    def read(self, name: str, database: str | None = None) -> DataFrame:
        """Read a table by name, or from its last write when the catalog does not know it."""
        qualified = self.qualified(name, database)
        stored = None if self.spark.catalog.tableExists(qualified) else self._latest(name, database)
        return self.spark.read.format(self.fmt).load(stored) if stored \
            else self.spark.table(qualified)

    def drop(self, name: str, database: str | None = None) -> None:
        """Remove a table if present. Its files stay for results that still read them, but
        neither this session nor a new one can read the table any more."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name, database)}")
        if self._latest(name, database):
            files, mark = file_system(self.spark, 
                join_path(self.path(name, database), self._new_version() + DROPPED))
            files.mkdirs(mark)

    def list_databases(self) -> DataFrame:
        return self.spark.sql("SHOW DATABASES")

    def list_tables(self, database: str | None = None) -> DataFrame:
        return self.spark.sql(f"SHOW TABLES IN {database}" if database else "SHOW TABLES")


def describe_schema(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Columns of a DataFrame as rows: position (1-based), column_name, data_type."""
    spark = df.sparkSession
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString())
            for i, f in enumerate(df.schema.fields)]
    out = spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")
    return out if table_name is not None else out.drop("table_name")


def add_lineage(df: DataFrame, source: str, load_time=None) -> DataFrame:
    """Append ``load_date`` (the write time, one value per table) and ``source`` (file name)."""
    stamp = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    return df.withColumns({"load_date": stamp, "source": F.lit(source)})
