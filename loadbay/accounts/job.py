"""The account load job: how feed text becomes account fields, how the
policy is looked up, and which fields a row needs before it may load; and the
job beside it that loads the senders' remarks as notes on accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from loadbay.accounts.schema import FEED_SCHEMA
from loadbay.functions import concat_key, is_blank, parse_decimal, parse_int32
from loadbay.operators.lookups import lookup_unique
from loadbay.plans.job_load import map_rows
from loadbay.spec import Entity, Job, Lookup

# The account entity of the CRM; the action travels with the fields.
ACCOUNT = Entity(
    name="account",
    schema=StructType([
        StructField("batch_key", StringType()), StructField("policy_id", StringType()),
        StructField("status", StringType()), StructField("salary", DecimalType(18, 2)),
        StructField("value_code", IntegerType()), StructField("account_number", IntegerType()),
    ]),
    key="account_number",
)
# A sender's remark on an account.
NOTE = Entity(
    name="note",
    schema=StructType([
        StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("run_no", IntegerType()),
        StructField("account_number", IntegerType()), StructField("note_text", StringType()),
    ]),
    key="note_key",
)
# The feed's columns that a note is made of.
NOTE_COLUMNS = ["file_name", "line_no", "run_no", "account_no", "remark"]

# Option set holding the value tier codes.
VALUE_TIER_SET = "value_tier"
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
MAPPED_COLUMNS = ["batch_key", "salary", "value_code", "account_number"]
VERSION_FIELDS = ["batch_key", "policy_id", "status", "salary", "value_code"]


def account_job() -> Job:
    """The account job as a declarative spec (needs an active session: its
    mappers are Spark columns). The status is the raw column itself."""
    return Job(
        job_id="accounts", entity=ACCOUNT,
        mappers={"batch_key": concat_key("policy_no", "account_no"), "salary": parse_decimal("salary_text"),
                 "account_number": parse_int32("account_no")},
        option_sets={"value_code": ("value_label", VALUE_TIER_SET)},
        lookups=[Lookup("policy_id", "policies", search="policy_no", source="policy_no", returned="policy_id",
                        created="created_at")],
        required=("account_number", "policy_id"), key="batch_key",
        record={"account_no": F.col("account_number")} | {name: F.col(name) for name in VERSION_FIELDS})


def notes_job() -> Job:
    """Each remark in the feed becomes a note once its account exists. What the
    line does to the account doesn't matter, and a note is never changed."""
    return Job(
        job_id="notes", entity=NOTE,
        accepts=lambda delivered: delivered.where(~is_blank("remark")).dropDuplicates(["file_name", "line_no"]),
        mappers={"note_key": concat_key("file_name", "line_no", sep=":"), "account_number": parse_int32("account_no"),
                 "note_text": F.col("remark")},
        lookups=[Lookup("on_account", "accounts", search="account_no", source="account_number", returned="account_no")],
        required=("on_account",), key="note_key", action=None,
        record={name: F.col(name) for name in [NOTE.key, *NOTE.fields]})


def map_feed(rows: DataFrame, option_labels: DataFrame) -> DataFrame:
    """Apply the account job's mappers: every input column is kept and the four
    mapped fields follow, computed in one projection after the option-set
    join (a broadcast of the small label table, so no shuffle)."""
    return map_rows(rows, account_job(), option_labels).select(*rows.columns, *MAPPED_COLUMNS)


def resolve_policy_once(rows: DataFrame, policies: DataFrame, as_of: Column,
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """Add policy_id (and ``extra`` policy columns): the single policy record
    with exactly the raw policy_no that was created before ``as_of``; none or
    several give NULL. One output row per input row, and one aggregate over the
    policies visible by then."""
    visible = policies.where(F.col("created_at") < as_of)
    return lookup_unique(rows, visible, source="policy_no", search="policy_no",
                         returned=["policy_id", *extra])


def schedule_literal(ts_text: str) -> Column:
    """A run's schedule as a timestamp without time zone."""
    return F.lit(ts_text).cast("timestamp_ntz")
