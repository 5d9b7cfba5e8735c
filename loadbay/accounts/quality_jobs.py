"""Data-quality jobs on the delivered feed: field checks, quarantine, and
reports on labels and policy numbers that block loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loadbay.accounts import schema as S
from loadbay.accounts.field_jobs import (
    ACCOUNT_NUMBER_SQL_EXPR, BATCH_KEY_SQL_EXPR, SALARY_SQL_EXPR, _TRIM,
)
from loadbay.accounts.job import VALUE_TIER_SET
from loadbay.functions import (
    concat_key, decimal_text, is_blank, is_known_action, norm_upper, parse_decimal, parse_int32,
)
from loadbay.operators.changes import reject_unknown_actions as _reject
from loadbay.operators.quality import count_failures, profile_text_columns, quarantine
from loadbay.session import new_state_dir

CHECK_NAMES = ["bad_action", "no_policy_no", "bad_account_no", "bad_salary", "unknown_value_label"]


def with_tier_match(feed: DataFrame, option_labels: DataFrame) -> DataFrame:
    """Feed rows plus ``_tier_known``: the value label is exactly a tier label."""
    tiers = (option_labels.where(F.col("set_name") == F.lit(VALUE_TIER_SET))
             .select(F.col("label").alias("_tier_label"), F.lit(True).alias("_tier_known")))
    joined = feed.join(tiers, feed["value_label"] == tiers["_tier_label"], "left")
    return joined.drop("_tier_label")


def field_checks() -> dict[str, Column]:
    """The field checks, in report order; each is True when the row fails."""
    return {
        "bad_action": ~is_known_action("action"),
        "no_policy_no": is_blank("policy_no"),
        "bad_account_no": parse_int32("account_no").isNull(),
        "bad_salary": F.col("salary_text").isNotNull() & parse_decimal("salary_text").isNull(),
        "unknown_value_label": F.col("value_label").isNotNull() & F.col("_tier_known").isNull(),
    }


def _checked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_tier_match(S.read(spark, data_dir, "account_feed"),
                           S.read(spark, data_dir, "option_labels"))


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines failing any field check, with their reasons; written to a
    side table (under the state folder) and read back."""
    out = quarantine(_checked_feed(spark, data_dir), field_checks(), ["file_name", "line_no"])
    path = f"{new_state_dir(spark, 'quarantine')}/feed_rows"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_CHECKS_SQL = f"""
SELECT f.file_name, f.line_no,
  coalesce(upper({_TRIM.format(x='f.action')}) NOT IN ('INSERT','UPDATE','DELETE'), true) AS bad_action,
  (f.policy_no IS NULL OR {_TRIM.format(x='f.policy_no')} = '') AS no_policy_no,
  ({ACCOUNT_NUMBER_SQL_EXPR}) IS NULL AS bad_account_no,
  (f.salary_text IS NOT NULL AND ({SALARY_SQL_EXPR}) IS NULL) AS bad_salary,
  (f.value_label IS NOT NULL AND o.label IS NULL) AS unknown_value_label
FROM account_feed f
LEFT JOIN option_labels o ON o.set_name = 'value_tier' AND o.label = f.value_label
"""

QUARANTINE_FEED_ROWS_SQL = f"""
SELECT DISTINCT file_name, line_no, reasons FROM (
  SELECT file_name, line_no, list_filter([
    CASE WHEN bad_action THEN 'bad_action' END,
    CASE WHEN no_policy_no THEN 'no_policy_no' END,
    CASE WHEN bad_account_no THEN 'bad_account_no' END,
    CASE WHEN bad_salary THEN 'bad_salary' END,
    CASE WHEN unknown_value_label THEN 'unknown_value_label' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({_CHECKS_SQL}))
WHERE len(reasons) > 0
"""


def field_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: distinct lines and the lines failing each check."""
    return count_failures(_checked_feed(spark, data_dir), field_checks(), "file_name",
                          ["file_name", "line_no"])


FIELD_ERROR_COUNTS_SQL = f"""
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE bad_action) AS bad_action,
  count(*) FILTER (WHERE no_policy_no) AS no_policy_no,
  count(*) FILTER (WHERE bad_account_no) AS bad_account_no,
  count(*) FILTER (WHERE bad_salary) AS bad_salary,
  count(*) FILTER (WHERE unknown_value_label) AS unknown_value_label
FROM (SELECT DISTINCT * FROM ({_CHECKS_SQL})) GROUP BY file_name
"""


def reject_unknown_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose action is not INSERT, UPDATE or DELETE."""
    feed = S.read(spark, data_dir, "account_feed")
    return _reject(feed).select("file_name", "line_no", "run_no", "action")


REJECT_UNKNOWN_ACTIONS_SQL = f"""
SELECT file_name, line_no, run_no, action FROM account_feed
WHERE coalesce(upper({_TRIM.format(x='action')}) NOT IN ('INSERT','UPDATE','DELETE'), true)
"""


def unknown_option_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value labels the option set doesn't know exactly, with the code of a
    label equal up to case and white space as a suggestion."""
    feed = S.read(spark, data_dir, "account_feed")
    labels = S.read(spark, data_dir, "option_labels").where(F.col("set_name") == F.lit(VALUE_TIER_SET))
    counts = (feed.where(F.col("value_label").isNotNull())
              .groupBy("value_label").agg(F.count(F.lit(1)).alias("rows")))
    unknown = counts.join(labels.select(F.col("label").alias("value_label")), "value_label", "left_anti")
    loose = (labels.groupBy(norm_upper("label").alias("_norm"))
             .agg(F.min("code").alias("suggested_code")))
    j = unknown.join(loose, norm_upper(unknown["value_label"]) == loose["_norm"], "left")
    return j.select("value_label", "rows", F.col("suggested_code").cast("int"))


UNKNOWN_OPTION_LABELS_SQL = f"""
WITH tiers AS (SELECT label, code FROM option_labels WHERE set_name = 'value_tier'),
counts AS (SELECT value_label, count(*) AS rows FROM account_feed
           WHERE value_label IS NOT NULL GROUP BY value_label)
SELECT c.value_label, c.rows,
  (SELECT min(code) FROM tiers t WHERE upper({_TRIM.format(x='t.label')}) = upper({_TRIM.format(x='c.value_label')}))
    AS suggested_code
FROM counts c WHERE c.value_label NOT IN (SELECT label FROM tiers)
"""


def orphan_policy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed policy numbers that no policy record carries."""
    feed = S.read(spark, data_dir, "account_feed")
    policies = S.read(spark, data_dir, "policies")
    counts = (feed.where(~is_blank("policy_no")).groupBy("policy_no").agg(
        F.count(F.lit(1)).alias("rows"), F.min("run_no").alias("first_run"),
        F.max("run_no").alias("last_run")))
    known = policies.where(F.col("policy_no").isNotNull()).select("policy_no").distinct()
    return counts.join(known, "policy_no", "left_anti")


ORPHAN_POLICY_NUMBERS_SQL = f"""
SELECT policy_no, count(*) AS rows, min(run_no) AS first_run, max(run_no) AS last_run
FROM account_feed
WHERE policy_no IS NOT NULL AND {_TRIM.format(x='policy_no')} <> ''
  AND policy_no NOT IN (SELECT policy_no FROM policies WHERE policy_no IS NOT NULL)
GROUP BY policy_no
"""


def ambiguous_policy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy numbers held by two or more records, with the feed rows they touch."""
    policies = S.read(spark, data_dir, "policies")
    feed = S.read(spark, data_dir, "account_feed")
    shared = (policies.where(F.col("policy_no").isNotNull()).groupBy("policy_no").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_list("policy_id")).alias("policy_ids"))
        .where(F.col("records") >= 2))
    rows = feed.groupBy("policy_no").agg(F.count(F.lit(1)).alias("feed_rows"))
    j = shared.join(rows, "policy_no", "left")
    return j.select("policy_no", "records", "policy_ids",
                    F.coalesce(F.col("feed_rows"), F.lit(0)).cast("bigint").alias("feed_rows"))


AMBIGUOUS_POLICY_NUMBERS_SQL = """
SELECT p.policy_no, p.records, p.policy_ids, coalesce(f.n, 0) AS feed_rows
FROM (SELECT policy_no, count(*) AS records, list_sort(list(policy_id)) AS policy_ids
      FROM policies WHERE policy_no IS NOT NULL GROUP BY policy_no HAVING count(*) >= 2) p
LEFT JOIN (SELECT policy_no, count(*) AS n FROM account_feed GROUP BY policy_no) f
  ON f.policy_no = p.policy_no
"""


def lookup_miss_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For feed policy numbers that miss the lookup, the policy numbers
    that equal them up to case and outer white space."""
    feed = S.read(spark, data_dir, "account_feed")
    policies = S.read(spark, data_dir, "policies").where(F.col("policy_no").isNotNull())
    counts = (feed.where(F.col("policy_no").isNotNull()).groupBy("policy_no")
              .agg(F.count(F.lit(1)).alias("rows")))
    misses = counts.join(policies.select("policy_no").distinct(), "policy_no", "left_anti")
    cands = policies.select(F.col("policy_no").alias("candidate_policy_no")).distinct().withColumn(
        "_norm", norm_upper("candidate_policy_no"))
    j = misses.join(cands, norm_upper(misses["policy_no"]) == cands["_norm"], "inner")
    return j.select("policy_no", "candidate_policy_no", "rows")


LOOKUP_MISS_CANDIDATES_SQL = f"""
WITH misses AS (SELECT policy_no, count(*) AS rows FROM account_feed
                WHERE policy_no IS NOT NULL
                  AND policy_no NOT IN (SELECT policy_no FROM policies WHERE policy_no IS NOT NULL)
                GROUP BY policy_no),
cands AS (SELECT DISTINCT policy_no AS candidate_policy_no FROM policies WHERE policy_no IS NOT NULL)
SELECT m.policy_no, c.candidate_policy_no, m.rows FROM misses m JOIN cands c
  ON upper({_TRIM.format(x='m.policy_no')}) = upper({_TRIM.format(x='c.candidate_policy_no')})
"""


def batch_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch keys made by two or more different raw (policy_no, account_no) pairs."""
    feed = S.read(spark, data_dir, "account_feed")
    pairs = (feed.groupBy(concat_key("policy_no", "account_no").alias("batch_key"),
                          "policy_no", "account_no").agg(F.count(F.lit(1)).alias("_n")))
    return (pairs.groupBy("batch_key").agg(F.count(F.lit(1)).alias("pairs"),
                                           F.sum("_n").cast("bigint").alias("rows"))
            .where(F.col("pairs") >= 2))


BATCH_KEY_COLLISIONS_SQL = f"""
SELECT batch_key, count(*) AS pairs, sum(n)::BIGINT AS rows FROM (
  SELECT {BATCH_KEY_SQL_EXPR} AS batch_key, policy_no, account_no, count(*) AS n
  FROM account_feed GROUP BY ALL)
GROUP BY batch_key HAVING count(*) >= 2
"""


def salary_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries whose text carries more than two decimals' precision, so
    loading rounds them. This is decided from the digits and the exponent of
    the text, so any number of decimals counts."""
    feed = S.read(spark, data_dir, "account_feed")
    salary = parse_decimal("salary_text")
    changed = feed.where(salary.isNotNull() & _more_decimals_than("salary_text", 2))
    return (changed.select("file_name", "line_no", "salary_text", salary.alias("salary"))
            .dropDuplicates(["file_name", "line_no"]))


def _more_decimals_than(c: str, scale: int) -> Column:
    """Whether a decimal numeral needs more than ``scale`` decimals: its last
    digit that is not 0 stands further right, exponent included."""
    parts = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
    whole, decimals, exponent = (F.regexp_extract(decimal_text(c), parts, k) for k in (1, 2, 3))
    power = F.when(exponent == "", F.lit(0).cast("long")).otherwise(F.coalesce(
        exponent.try_cast("long"), F.when(exponent.startswith("-"), F.lit(-10**15)).otherwise(F.lit(10**15))))
    digits = F.concat(whole, decimals)
    significant = F.regexp_replace(digits, "0+$", "")
    needed = F.length(decimals) - (F.length(digits) - F.length(significant)) - power
    return (significant != "") & (needed > scale)


SALARY_ROUNDING_AUDIT_SQL = f"""
SELECT DISTINCT file_name, line_no, salary_text, salary FROM (
  SELECT file_name, line_no, salary_text, {SALARY_SQL_EXPR} AS salary,
         TRY_CAST({_TRIM.format(x="replace(salary_text, ',', '.')")} AS DECIMAL(38,20)) AS exact
  FROM account_feed)
WHERE salary IS NOT NULL AND salary IS DISTINCT FROM exact
"""


def repeated_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines delivered more than once, with their number of copies."""
    feed = S.read(spark, data_dir, "account_feed")
    return (feed.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


REPEATED_FEED_LINES_SQL = """
SELECT file_name, line_no, count(*) AS copies FROM account_feed
GROUP BY file_name, line_no HAVING count(*) > 1
"""


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value of each text column."""
    return profile_text_columns(S.read(spark, data_dir, "account_feed"), S.FEED_TEXT_COLUMNS)


FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {_TRIM.format(x=c)} = '') AS blanks,
  count(DISTINCT {c}) AS distinct_values, max(length({c}))::INTEGER AS max_length
FROM account_feed""" for c in S.FEED_TEXT_COLUMNS)
