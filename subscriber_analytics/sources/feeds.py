"""The five raw subscriber feeds: their declared columns, keys and readers.

A feed arrives as one file per entity in a source folder. Parquet is the default format;
CSV with a header is read with the declared types for the known columns and text for any
extra column, so no type-inference pass over the data is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from subscriber_analytics.session import join_path

_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class Feed:
    """One raw feed: where it lives, its lineage label and the rules that key it."""

    name: str
    source: str
    bronze_table: str
    silver_table: str
    key: str
    required: str
    date_column: str | None
    columns: tuple[tuple[str, str], ...]

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in self.columns])

    def path(self, source_dir: str, fmt: str = "parquet") -> str:
        return join_path(source_dir, f"{self.name}.{fmt}")


CUSTOMERS = Feed(
    name="customers", source="customers.csv", bronze_table="bronze_customers",
    silver_table="silver_customers", key="customer_id", required="customer_id",
    date_column="join_date",
    columns=(("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
             ("email", "string"), ("gender", "string"), ("age", "int"),
             ("join_date", "string"), ("is_active", "boolean"), ("churn_flag", "int"),
             ("device_type", "string"), ("preferred_channel", "string"),
             ("plan_id", "bigint")))

PLANS = Feed(
    name="plans", source="plans.csv", bronze_table="bronze_plans",
    silver_table="silver_plans", key="plan_id", required="plan_id", date_column=None,
    columns=(("plan_id", "bigint"), ("plan_name", "string"), ("plan_type", "string"),
             ("monthly_price", "double"), ("data_quota_gb", "double"),
             ("voice_minutes", "string"), ("sms_per_day", "string"),
             ("validity_days", "int"), ("is_5g_enabled", "boolean")))

USAGE = Feed(
    name="internet_usage", source="internet_usage.csv", bronze_table="bronze_usage",
    silver_table="silver_usage", key="usage_id", required="customer_id",
    date_column="session_date",
    columns=(("usage_id", "bigint"), ("customer_id", "bigint"), ("plan_id", "bigint"),
             ("data_used_mb", "double"), ("session_duration_min", "int"),
             ("session_date", "string"), ("network_type", "string")))

RECHARGE = Feed(
    name="recharge", source="recharge.csv", bronze_table="bronze_recharge",
    silver_table="silver_recharge", key="recharge_id", required="customer_id",
    date_column="recharge_date",
    columns=(("recharge_id", "bigint"), ("customer_id", "bigint"), ("plan_id", "bigint"),
             ("amount", "double"), ("cashback", "double"), ("channel", "string"),
             ("status", "string"), ("recharge_date", "string")))

COMPLAINTS = Feed(
    name="complaints", source="complaints.csv", bronze_table="bronze_complaints",
    silver_table="silver_complaints", key="complaint_id", required="customer_id",
    date_column="complaint_date",
    columns=(("complaint_id", "bigint"), ("customer_id", "bigint"),
             ("complaint_type", "string"), ("status", "string"), ("priority", "string"),
             ("resolution_days", "int"), ("complaint_date", "string"),
             ("remarks", "string")))

# Load order of the bronze layer.
FEEDS: tuple[Feed, ...] = (CUSTOMERS, PLANS, USAGE, RECHARGE, COMPLAINTS)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


# What Spark's CSV reader puts into empty fields to tell them from empty text; no text looks so.
NO_VALUE = "\0no value\0"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file, or a folder of them, with headers; with a schema no inference pass is made.

    Values may be quoted, with quotes doubled inside, and may hold line breaks. An empty field is
    NULL and a quoted empty one is empty text. One file is read by one task, so a large feed
    should arrive as a folder of part files.
    """
    reader = spark.read.options(header=True, mode="PERMISSIVE", escape='"', multiLine=True,
                                nullValue=NO_VALUE)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def _csv_schema(spark: SparkSession, feed: Feed, path: str) -> T.StructType:
    """Declared types for known columns, text for extra ones, in the file's header order."""
    header = spark.read.option("header", True).csv(path).columns
    declared = dict(feed.columns)
    return T.StructType([T.StructField(c, _TYPES[declared.get(c, "string")], True)
                         for c in header])


def read_feed(spark: SparkSession, source_dir: str, feed: Feed | str,
              fmt: str = "parquet") -> DataFrame:
    """Read one raw feed untouched: every row, every column, declared types.

    Known columns that arrive with another type are cast to the declared one (a value that
    does not convert becomes NULL, for the quality reports to count); unknown extra columns
    pass through unchanged and in place.
    """
    feed = FEEDS_BY_NAME[feed] if isinstance(feed, str) else feed
    path = feed.path(source_dir, fmt)
    if fmt == "csv":
        df = csv_scan(spark, path, _csv_schema(spark, feed, path))
    else:
        df = spark.read.format(fmt).load(path)
    missing = [c for c in feed.column_names if c not in df.columns]
    if missing:
        raise ValueError(f"feed {feed.name} at {path} lacks declared columns {missing}; "
                         f"the cleaning rules and joins need every one of them")
    declared = dict(feed.columns)
    current = dict((f.name, f.dataType) for f in df.schema.fields)
    casts = {c: df[c].try_cast(_TYPES[t]) for c, t in declared.items()
             if c in current and current[c] != _TYPES[t]}
    return df.withColumns(casts) if casts else df


def read_churn_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The days on which subscribers left (``customer_id``, ``churn_date`` as text), delivered
    beside the feeds."""
    return (spark.read.parquet(join_path(source_dir, "churn_dates.parquet"))
            .select("customer_id", "churn_date"))


def read_side_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table delivered beside the feeds, for instance ``towers`` or ``customer_extracts``."""
    return spark.read.parquet(join_path(source_dir, f"{name}.parquet"))
