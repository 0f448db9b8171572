"""Replaying dead letters stores nothing twice; outages equal a plain walk over each project's messages."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from logweave.operators import ingest as ops
from logweave.plans import ingest
from logweave.sources.tables import read_table
from logweave.store import shards


def test_replay_stores_each_message_once(spark, sf0001, scratch):
    tables, dead = os.path.join(scratch, "tables"), os.path.join(scratch, "dead")
    shards.create_shard_tables(spark, tables)
    messages, letters = read_table(spark, sf0001, "log_messages"), read_table(spark, sf0001, "dead_letter_backlog")
    ingest.write_ingest(spark, messages, tables, dead)
    before = {r.msg_id for r in ops.stored_records(messages, ["msg_id"]).collect()}
    renamed = letters.withColumnRenamed("raw", "data")
    good = {r.msg_id for r in ops.stored_records(renamed, ["msg_id"]).collect()}
    reasons = {r.msg_id: r.reject_reason for r in ops.dead_letter_records(renamed.drop("reject_reason", "ingestion_time")).collect()}
    report = ingest.replay_dead_letters(spark, letters, tables, dead).collect()
    assert len(report) == letters.select("msg_id").distinct().count()
    for r in report:
        want = "already_stored" if r.msg_id in before else "stored" if r.msg_id in good else "rejected"
        assert (r.outcome, r.reject_reason) == (want, reasons.get(r.msg_id) if want == "rejected" else None)
        assert (r.timestamp is not None) == (r.log_date is not None) == (want == "stored")
    assert len({r.outcome for r in report}) == 3
    counts = lambda path: Counter(r.msg_id for r in spark.read.parquet(path).select("msg_id").collect())
    stored, rejected = counts(tables), counts(dead)
    assert set(stored) == before | good and set(stored.values()) == set(rejected.values()) == {1}
    again = ingest.replay_dead_letters(spark, letters, tables, dead)
    assert again.where("outcome = 'stored'").count() == 0
    assert (counts(tables), counts(dead)) == (stored, rejected)


def test_a_repeated_batch_adds_no_rows(spark, sf0001, scratch):
    tables, dead, marks, blocked = (os.path.join(scratch, p) for p in ("once", "once-dead", "once-marks", "blocked"))
    shards.create_shard_tables(spark, tables)
    messages = read_table(spark, sf0001, "log_messages")
    with open(blocked, "w"):
        pass
    # The first run stores the records and then fails, as its dead letters can't be written.
    with pytest.raises(Exception):
        ingest.ingest_once(spark, messages, tables, blocked, marks, "day 1")
    stored = shards.read_shards(spark, tables).count()
    assert stored > 0
    counters = [ingest.ingest_once(spark, messages, tables, dead, marks, "day 1") for _ in range(2)]
    assert shards.read_shards(spark, tables).count() == stored == counters[0]["stored"]
    rejected = spark.read.parquet(dead).count()
    assert counters[0] == counters[1] and counters[0]["messages"] == stored + rejected and rejected > 0


def test_outages(spark, sf001):
    sent = defaultdict(list)
    for r in pq.read_table(f"{sf001}/log_messages.parquet", columns=["source_project", "publish_time"]).to_pylist():
        sent[r["source_project"]].append(r["publish_time"].replace(tzinfo=None))
    want = set()
    for s in pq.read_table(f"{sf001}/log_sources.parquet").to_pylist():
        end = min(x.replace(tzinfo=None) for x in (dt.datetime(2024, 4, 1), s["retired_at"]) if x)
        times = sorted(t for t in sent[s["project_id"]] if t < end)
        for a, b in zip(times, [*times[1:], None]):
            if (b or end) - a > dt.timedelta(hours=24):
                want.add((s["project_id"], s["team"], a, b, round(((b or end) - a).total_seconds() / 3600, 6)))
    found = ingest.source_outages(spark, sf001).selectExpr(
        "project_id", "team", "cast(silent_from as timestamp_ntz)", "cast(silent_until as timestamp_ntz)", "round(silent_hours, 6)")
    assert {tuple(r) for r in found.collect()} == want and want
