"""Landing-file parsing, catalog reads, the fallback source and JDBC."""

import csv
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadbay.accounts import field_jobs
from loadbay.accounts.schema import POLICIES_SCHEMA
from loadbay.sources.tables import read_table


def test_read_table_ignores_case_and_tolerates_absence(spark, sf001):
    got = field_jobs.read_table(spark, sf001, "POLICIES")
    assert got.count() == pq.read_metadata(f"{sf001}/policies.parquet").num_rows
    missing = read_table(spark, "no_such_table", POLICIES_SCHEMA)
    assert missing.count() == 0 and missing.columns == POLICIES_SCHEMA.fieldNames()


def test_fallback_uses_the_feed_when_the_run_has_rows(spark, sf001):
    got = field_jobs.source_with_fallback(spark, sf001, run=6)
    feed = spark.read.parquet(f"{sf001}/account_feed.parquet").where(F.col("run_no") == 6)
    assert got.count() == feed.count()
    assert got.where(F.col("retry_count") != 0).count() == 0


def feed_lines_of(spark, data_dir):
    from loadbay.accounts import schema
    return schema.read(spark, data_dir, "feed_lines")
