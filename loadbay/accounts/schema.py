"""Schemas of the account load's tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The delivered feed: file position, delivering run, and the sender's text.
FEED_TEXT_COLUMNS = ["action", "policy_no", "status", "value_label", "salary_text",
                     "account_no", "remark"]
FEED_SCHEMA = _schema(
    ("file_name", StringType()), ("line_no", LongType()), ("run_no", IntegerType()),
    ("action", StringType()), ("policy_no", StringType()), ("status", StringType()),
    ("value_label", StringType()), ("salary_text", StringType()),
    ("account_no", StringType()), ("changed_at", TimestampNTZType()),
    ("remark", StringType()),
)
# Staged (pending) rows: the feed's columns plus the retry counter.
STAGED_SCHEMA = StructType(FEED_SCHEMA.fields + [StructField("retry_count", IntegerType(), True)])
FEED_LINES_SCHEMA = _schema(("file_name", StringType()), ("line_no", LongType()),
                            ("text", StringType()))
POLICIES_SCHEMA = _schema(
    ("policy_id", StringType()), ("policy_no", StringType()), ("batch_key", StringType()),
    ("product_code", StringType()), ("state", StringType()),
    ("created_at", TimestampNTZType()), ("modified_at", TimestampNTZType()),
)
ACCOUNTS_SCHEMA = _schema(
    ("account_no", LongType()), ("batch_key", StringType()), ("policy_id", StringType()),
    ("status", StringType()), ("salary", DecimalType(18, 2)), ("value_code", IntegerType()),
    ("modified_at", TimestampNTZType()),
)
OPTION_LABELS_SCHEMA = _schema(("set_name", StringType()), ("label", StringType()),
                               ("code", IntegerType()))
PRODUCTS_SCHEMA = _schema(("product_code", StringType()), ("product_id", StringType()),
                          ("product_name", StringType()), ("line_of_business", StringType()))
LOAD_RUNS_SCHEMA = _schema(
    ("run_no", IntegerType()), ("attempt", IntegerType()),
    ("scheduled_at", TimestampNTZType()), ("started_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()), ("outcome", StringType()),
)

SCHEMAS = {
    "account_feed": FEED_SCHEMA,
    "staged_rows": STAGED_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "policies": POLICIES_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "option_labels": OPTION_LABELS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its explicit schema: no inference, so text stays
    text (a key like '007' is not turned into the number 7)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
