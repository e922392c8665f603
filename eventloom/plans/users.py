"""Jobs about single users: whose events are whose, and the removal of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import messages as M
from eventloom.functions import records as R
from eventloom.operators import owners as O
from eventloom.session import checkpoint_dir, new_work_dir, prepare_session
from eventloom.sinks import buckets as B
from eventloom.sinks import tables as T
from eventloom.sources.tables import read_table

ERASED_FROM = ["stored_events", "trigger_messages", "subscription_rows", "analytics_records"]


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, name)


def resolve_event_users(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Find the user of every valid event, write the events clustered by user, and read them back."""
    events = O.resolve_users(_read(spark, base_dir, "subscription_rows"), _read(spark, base_dir, "analytics_records"))
    root = output_root or new_work_dir(spark, "resolved_events")
    version = T.write_new_version(T.clustered_by_user(events), root)
    return spark.read.parquet(f"{root}/version={version}")


def _with_person(name: str, rows: DataFrame) -> DataFrame:
    """The rows of one table with ``person``, the user they belong to; null for nobody's rows."""
    if name == "trigger_messages":
        return rows.withColumn("person", R.json_string_field(M.decode_steps(F.col("data"))["parsed"], "$.user_id"))
    if name in ("subscription_rows", "analytics_records"):
        ids = O.billing_ids(rows) if name == "subscription_rows" else O.analytics_ids(rows)
        return O.with_person(ids.select(*rows.columns, "own_id", "second_id")).select(
            *rows.columns, F.coalesce("own_id", "owner").alias("person"))
    return rows.withColumn("person", F.col("user_id"))


def _persons(chosen: DataFrame) -> DataFrame:
    return chosen.select(F.col("user_id").alias("person"))


def _lost(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows per chosen user, for those who have any."""
    return rows.groupBy("person").count().join(_persons(chosen), "person", "left_semi")


def _without(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    return rows.join(_persons(chosen), "person", "left_anti").select(*[c for c in rows.columns if c != "person"])


def erase_users(spark: SparkSession, base_dir: str, users: list[str] | None = None, output_root: str | None = None) -> DataFrame:
    """Erase users from every table that holds them; returns how many rows each table lost per user.

    ``users`` are the ids to erase; by default those of the profiles whose state is Expired. A
    billing row or analytics record that names no user belongs to the owner of its second id.

    The tables without the erased rows go below ``output_root``. Stored events are kept there in user
    buckets: where that table exists already, only buckets that hold an erased user are rewritten and
    all other files stay. The other tables are written as new versions, to be put in place of the old.
    Raises ``RuntimeError`` if a written table still holds a row of an erased user.
    """
    checkpoint_dir(spark)
    root = output_root or new_work_dir(spark, "erased_users")
    profiles = _read(spark, base_dir, "profile_snapshot")
    chosen = profiles.where("state = 'Expired'").select("user_id") if users is None else spark.createDataFrame([(u,) for u in users], "user_id string")
    chosen = chosen.where("user_id is not null").distinct().checkpoint()
    receipt = chosen
    T.write_new_version(_without(_with_person("profile_snapshot", profiles), chosen), f"{root}/profile_snapshot")
    for name in ERASED_FROM:
        rows = _read(spark, base_dir, name)
        if name == "stored_events":
            lost = _erase_stored_events(rows, chosen, f"{root}/{name}")
        else:
            owned = _with_person(name, rows)
            lost = _lost(owned, chosen).checkpoint()
            T.write_new_version(_without(owned, chosen), f"{root}/{name}")
        receipt = receipt.join(lost.select(F.col("person").alias("user_id"), F.col("count").alias(name)), "user_id", "left")
    _check_erased(spark, root, chosen, _read(spark, base_dir, "stored_events").schema)
    return receipt.select("user_id", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ERASED_FROM])


def _erase_stored_events(events: DataFrame, chosen: DataFrame, root: str) -> DataFrame:
    """Erase users from the bucketed event table, which is created from ``events`` where there is none."""
    spark = events.sparkSession
    if B.bucket_count(spark, root) is None:
        B.write_buckets(events, root)
    bucket = B.user_bucket(B.bucket_count(spark, root) or B.BUCKETS).alias("bucket")
    possible = [r.bucket for r in chosen.select(bucket).distinct().collect()]
    lost = _lost(_with_person("stored_events", B.read_buckets(spark, root, events.schema, possible)), chosen).checkpoint()
    touched = [r.bucket for r in lost.select(F.col("person").alias("user_id")).select(bucket).distinct().collect()]
    if touched:
        rest = _with_person("stored_events", B.read_buckets(spark, root, events.schema, touched))
        B.write_buckets(_without(rest, chosen), root, touched)
    return lost


def _check_erased(spark: SparkSession, root: str, chosen: DataFrame, stored) -> None:
    for name in ["profile_snapshot", *ERASED_FROM]:
        rows = B.read_buckets(spark, f"{root}/{name}", stored) if name == "stored_events" else T.read_latest(spark, f"{root}/{name}")
        if not _lost(_with_person(name, rows), chosen).isEmpty():
            raise RuntimeError(f"{name} still holds rows of erased users")
