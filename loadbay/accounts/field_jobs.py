"""Field-level jobs of the account load: each shows one mapper, lookup or
routing step over the whole feed. The ``*_SQL`` constants state the same
results in DuckDB SQL over the tables registered as views by their names;
the tests compare both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType

from loadbay.accounts import schema as S
from loadbay.accounts.daily_load import run_schedule
from loadbay.accounts.job import (
    ACCOUNT, map_feed as _map_feed, resolve_policy_once, schedule_literal,
)
from loadbay.functions import concat_key, copy_text, parse_decimal, parse_int32
from loadbay.operators.lookups import lookup_join
from loadbay.operators.mapping import apply_converter, project_entity as _project, join_option_set
from loadbay.operators.routing import filter_valid as _filter_valid, validate_required as _validate
from loadbay.plans.store import RunStore
from loadbay.session import new_state_dir
from loadbay.sources.tables import read_table as _read_table, source_with_fallback as _fallback

# Reusable SQL pieces (DuckDB): white space is U+0000..U+0020.
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_SALARY_TEXT = _TRIM.format(x="replace(salary_text, ',', '.')")
SALARY_SQL_EXPR = (
    f"CASE WHEN regexp_full_match({_SALARY_TEXT}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"THEN TRY_CAST({_SALARY_TEXT} AS DECIMAL(18,2)) END")
_ACCOUNT_TEXT = _TRIM.format(x="account_no")
ACCOUNT_NUMBER_SQL_EXPR = (
    f"CASE WHEN regexp_full_match({_ACCOUNT_TEXT}, '[+-]?[0-9]+') "
    f"THEN TRY_CAST({_ACCOUNT_TEXT} AS INTEGER) END")
BATCH_KEY_SQL_EXPR = "concat_ws('', policy_no, account_no)"


def copy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity's status field is the feed's status, copied unchanged."""
    feed = S.read(spark, data_dir, "account_feed")
    return feed.select("file_name", "line_no", copy_text("status").alias("status"))


COPY_STATUS_SQL = "SELECT file_name, line_no, status FROM account_feed"


def parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal-comma salary text as decimal(18,2); NULL if not a number."""
    feed = S.read(spark, data_dir, "account_feed")
    return feed.select("file_name", "line_no", "salary_text",
                       parse_decimal("salary_text").alias("salary"))


PARSE_SALARY_SQL = (f"SELECT file_name, line_no, salary_text, {SALARY_SQL_EXPR} AS salary "
                    "FROM account_feed")


def parse_account_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account number text as a 32-bit integer; NULL unless a plain integer in range."""
    feed = S.read(spark, data_dir, "account_feed")
    return feed.select("file_name", "line_no", "account_no",
                       parse_int32("account_no").alias("account_number"))


PARSE_ACCOUNT_NUMBER_SQL = (f"SELECT file_name, line_no, account_no, "
                            f"{ACCOUNT_NUMBER_SQL_EXPR} AS account_number FROM account_feed")


def map_value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value tier label -> option-set code by exact label match."""
    mapped = _map_feed(S.read(spark, data_dir, "account_feed"),
                       S.read(spark, data_dir, "option_labels"))
    return mapped.select("file_name", "line_no", "value_label", "value_code")


MAP_VALUE_TIER_SQL = """
SELECT f.file_name, f.line_no, f.value_label, o.code AS value_code
FROM account_feed f
LEFT JOIN option_labels o ON o.set_name = 'value_tier' AND o.label = f.value_label
"""


def build_batch_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """policy_no directly followed by account_no, raw; NULL parts skipped."""
    feed = S.read(spark, data_dir, "account_feed")
    return feed.select("file_name", "line_no", concat_key("policy_no", "account_no").alias("batch_key"))


BUILD_BATCH_KEY_SQL = f"SELECT file_name, line_no, {BATCH_KEY_SQL_EXPR} AS batch_key FROM account_feed"


def build_batch_key_separated(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``build_batch_key`` with '|' between the parts, so pairs can't collide."""
    feed = S.read(spark, data_dir, "account_feed")
    return feed.select("file_name", "line_no",
                       concat_key("policy_no", "account_no", sep="|").alias("batch_key"))


BUILD_BATCH_KEY_SEPARATED_SQL = ("SELECT file_name, line_no, concat_ws('|', policy_no, account_no) "
                                 "AS batch_key FROM account_feed")


def status_code_converter(option_labels: DataFrame):
    """A job's own converter: the account status label -> its code in the
    CRM's 'account_status' option set, matched after trimming white space
    and ignoring case (senders type statuses in any case)."""
    from loadbay.functions.text import norm_upper

    codes = (option_labels.where(F.col("set_name") == F.lit("account_status"))
             .select(F.upper(F.col("label")).alias("_status_label"), F.col("code").alias("_status_code")))

    def convert(df: DataFrame, target: str) -> DataFrame:
        keyed = df.withColumn("_status_key", norm_upper("status"))
        joined = keyed.join(codes, keyed["_status_key"] == codes["_status_label"], "left")
        return joined.select(*[F.col(c) for c in df.columns],
                             F.col("_status_code").cast(IntegerType()).alias(target))

    return convert


def apply_custom_converter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the status code field through the job's converter hook."""
    feed = S.read(spark, data_dir, "account_feed").select("file_name", "line_no", "status")
    converter = status_code_converter(S.read(spark, data_dir, "option_labels"))
    return apply_converter(feed, "status_code", converter)


APPLY_CUSTOM_CONVERTER_SQL = f"""
SELECT f.file_name, f.line_no, f.status, o.code AS status_code
FROM account_feed f
LEFT JOIN option_labels o ON o.set_name = 'account_status'
 AND upper(o.label) = upper({_TRIM.format(x='f.status')})
"""


def account_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the CRM's status code by a converter that matches labels exactly."""
    labels = S.read(spark, data_dir, "option_labels")
    feed = S.read(spark, data_dir, "account_feed").select("file_name", "line_no", "status")
    return apply_converter(feed, "status_code", lambda rows, target: join_option_set(
        rows, labels, "status", target, "account_status"))


ACCOUNT_STATUS_CODES_SQL = """
SELECT f.file_name, f.line_no, f.status, o.code AS status_code
FROM account_feed f LEFT JOIN option_labels o ON o.set_name = 'account_status' AND o.label = f.status
"""


def map_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with its raw columns and the four mapped fields."""
    return _map_feed(S.read(spark, data_dir, "account_feed"), S.read(spark, data_dir, "option_labels"))


MAP_FEED_SQL = f"""
SELECT f.*, {BATCH_KEY_SQL_EXPR} AS batch_key, {SALARY_SQL_EXPR} AS salary,
       o.code AS value_code, {ACCOUNT_NUMBER_SQL_EXPR} AS account_number
FROM account_feed f
LEFT JOIN option_labels o ON o.set_name = 'value_tier' AND o.label = f.value_label
"""


def project_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped feed rows cut to the account entity's fields and the action."""
    return _project(map_feed(spark, data_dir), ACCOUNT.fields, ACCOUNT.action_column)


PROJECT_ENTITY_SQL = f"""
SELECT action, status, {BATCH_KEY_SQL_EXPR} AS batch_key, {SALARY_SQL_EXPR} AS salary,
       o.code AS value_code, {ACCOUNT_NUMBER_SQL_EXPR} AS account_number
FROM account_feed f
LEFT JOIN option_labels o ON o.set_name = 'value_tier' AND o.label = f.value_label
"""

# The required fields of the standalone check: the parsed account number
# and the raw policy number.
CHECK_REQUIRED = ("account_number", "policy_no")


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag mapped rows 'VALID' when account_number and policy_no are present."""
    flagged = _validate(map_feed(spark, data_dir), CHECK_REQUIRED, "valid")
    return flagged.select("file_name", "line_no", "account_number", "policy_no", "valid")


VALIDATE_REQUIRED_SQL = f"""
SELECT file_name, line_no, account_number, policy_no,
       CASE WHEN account_number IS NOT NULL AND policy_no IS NOT NULL
                 AND trim(policy_no, ' ') <> '' THEN 'VALID' END AS valid
FROM (SELECT *, {ACCOUNT_NUMBER_SQL_EXPR} AS account_number FROM account_feed)
"""


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the rows flagged 'VALID' by ``validate_required``."""
    return _filter_valid(validate_required(spark, data_dir), "valid")


FILTER_VALID_SQL = f"SELECT * FROM ({VALIDATE_REQUIRED_SQL}) WHERE valid = 'VALID'"


def lookup_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left lookup of every matching policy record by exact policy number."""
    feed = S.read(spark, data_dir, "account_feed").select("file_name", "line_no", "policy_no")
    policies = S.read(spark, data_dir, "policies")
    return lookup_join(feed, policies, source="policy_no", search="policy_no",
                       returned="policy_id", target="policy_id")


LOOKUP_POLICY_SQL = """
SELECT f.file_name, f.line_no, f.policy_no, p.policy_id
FROM account_feed f LEFT JOIN policies p ON p.policy_no = f.policy_no
"""


def _schedule(spark: SparkSession, data_dir: str, run: int):
    return schedule_literal(run_schedule(S.read(spark, data_dir, "load_runs"))[run])


def lookup_policy_unique(spark: SparkSession, data_dir: str, run: int = 6) -> DataFrame:
    """The single policy record visible to ``run`` with exactly the raw
    number; NULL when none or several are."""
    feed = S.read(spark, data_dir, "account_feed").select("file_name", "line_no", "policy_no")
    return resolve_policy_once(feed, S.read(spark, data_dir, "policies"),
                               _schedule(spark, data_dir, run))


def unique_policy_sql(run: int = 6) -> str:
    return f"""
WITH sched AS (SELECT min(scheduled_at) AS at FROM load_runs WHERE run_no = {run}),
vis AS (SELECT policy_no, count(*) AS n, min(policy_id) AS policy_id, min(product_code) AS product_code
        FROM policies, sched WHERE policy_no IS NOT NULL AND created_at < sched.at GROUP BY policy_no)
SELECT f.file_name, f.line_no, f.policy_no, v.policy_id, v.product_code
FROM account_feed f LEFT JOIN vis v ON v.policy_no = f.policy_no AND v.n = 1
"""


LOOKUP_POLICY_UNIQUE_SQL = (f"SELECT file_name, line_no, policy_no, policy_id "
                            f"FROM ({unique_policy_sql(6)})")


def resolve_lookups(spark: SparkSession, data_dir: str, run: int = 6) -> DataFrame:
    """The job's lookup chain: policy by number, then the policy's product."""
    feed = S.read(spark, data_dir, "account_feed").select("file_name", "line_no", "policy_no")
    with_policy = resolve_policy_once(feed, S.read(spark, data_dir, "policies"),
                                      _schedule(spark, data_dir, run), extra=("product_code",))
    products = S.read(spark, data_dir, "products")
    with_product = lookup_join(with_policy, products, source="product_code",
                               search="product_code", returned="product_id", target="product_id")
    return with_product.select("file_name", "line_no", "policy_id", "product_id")


RESOLVE_LOOKUPS_SQL = f"""
SELECT u.file_name, u.line_no, u.policy_id, p.product_id
FROM ({unique_policy_sql(6)}) u LEFT JOIN products p ON p.product_code = u.product_code
"""


def stage_rows(spark: SparkSession, data_dir: str, run: int = 6) -> DataFrame:
    """Stage run ``run``'s new feed rows at retry_count 0 as the run's
    snapshot (replacing an earlier one) and read it back."""
    feed = S.read(spark, data_dir, "account_feed")
    staged = feed.where(F.col("run_no") == F.lit(run)).withColumn(
        "retry_count", F.lit(0).cast("int"))
    store = RunStore(spark, new_state_dir(spark, "staging"))
    attempt = store.begin(run)
    store.write(staged, run, attempt, "staged")
    store.commit(run, attempt)
    return store.read(run, "staged", S.STAGED_SCHEMA)


STAGE_ROWS_SQL = "SELECT *, 0::INTEGER AS retry_count FROM account_feed WHERE run_no = 6"


def increment_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age the pending rows: retry_count + 1 (NULL counts as 0), written as
    the next snapshot, which is read back."""
    staged = S.read(spark, data_dir, "staged_rows")
    aged = staged.withColumn("retry_count",
                             (F.coalesce(F.col("retry_count"), F.lit(0)) + 1).cast("int"))
    store = RunStore(spark, new_state_dir(spark, "staging"))
    attempt = store.begin(1)
    store.write(aged, 1, attempt, "staged")
    store.commit(1, attempt)
    return store.read(1, "staged", S.STAGED_SCHEMA)


INCREMENT_RETRY_SQL = ("SELECT * REPLACE ((coalesce(retry_count, 0) + 1)::INTEGER AS retry_count) "
                       "FROM staged_rows")


def read_table(spark: SparkSession, data_dir: str, name: str = "policies") -> DataFrame:
    """Read a catalog table by name (ignoring case); empty if it is absent.
    The policies table is registered under its name first."""
    S.read(spark, data_dir, "policies").createOrReplaceTempView("policies")
    return _read_table(spark, name, S.POLICIES_SCHEMA)


READ_TABLE_SQL = "SELECT * FROM policies"


def source_with_fallback(spark: SparkSession, data_dir: str, run: int = 18) -> DataFrame:
    """The run's feed rows at retry_count 0 if any were delivered, else the
    staged rows with their stored counters."""
    return _fallback(S.read(spark, data_dir, "account_feed"), S.read(spark, data_dir, "staged_rows"),
                     run)


SOURCE_WITH_FALLBACK_SQL = """
SELECT * FROM staged_rows WHERE NOT EXISTS (SELECT 1 FROM account_feed WHERE run_no = 18)
UNION ALL
SELECT *, 0::INTEGER AS retry_count FROM account_feed WHERE run_no = 18
"""
