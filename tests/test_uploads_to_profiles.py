"""From announced uploads to profiles, against profiles built from the same files in one batch."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.operators import ingest as I
from eventloom.operators import normalize as N
from eventloom.operators import notices as NT
from eventloom.operators import profiles as P
from eventloom.sources.tables import read_table
from eventloom.streaming import jobs as streams


def batch_profiles(spark, base):
    fetched, _ = I.fetch_notified(NT.accepted_uploads(read_table(spark, base, "object_notices")), read_table(spark, base, "landed_objects"))
    billing, zips = I.parse_notified(fetched)
    records = zips.where("error is null").select("source_file", "member", "record_index", "record")
    return P.build_profiles(N.normalize_subscription(billing), N.valid_analytics(records, N.STOP_MEMBER))


def test_profiles_follow_uploads_in_two_runs(spark, small_dir):
    base, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    read_table(spark, small_dir, "landed_objects").write.parquet(os.path.join(base, "landed_objects.parquet"))
    notices, path = read_table(spark, small_dir, "object_notices"), os.path.join(base, "object_notices.parquet")
    late = F.pmod(F.xxhash64("notice_id"), F.lit(2)) == 1
    notices.where(~late).coalesce(1).write.parquet(path)
    first = streams.uploads_to_profiles(spark, base, out).count()
    # The rest arrives after a restart, with every earlier notice delivered again.
    notices.coalesce(1).write.mode("append").parquet(path)
    got = streams.uploads_to_profiles(spark, base, out).select(*schemas.PROFILE_COLUMNS).collect()
    assert sorted(got, key=repr) == sorted(batch_profiles(spark, base).collect(), key=repr)
    assert len(got) >= first and len(got) > 0
    ids = spark.read.parquet(f"{out}/outbox").agg(F.count("message_id"), F.count("publish_time"), F.count("*")).first()
    assert ids[0] == ids[1] == ids[2] > 0
