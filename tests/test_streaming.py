"""Streaming jobs equal their batch counterparts across micro-batches and restarts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweave.operators import alerts, ingest as ops, metrics
from logweave.schemas import LOG_MESSAGES
from logweave.functions.ids import span_id_for
from logweave.sources.envelopes import publish, resolved_level
from logweave.sources.tables import read_table
from logweave.store import files
from logweave.store import shards as store
from logweave.streaming import jobs
from logweave.streaming.seen import SeenMessages


def _land(folder, table, parts):
    """Write row ranges of ``table`` as numbered landing files, in order."""
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in parts:
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{i:04d}.parquet"))


@pytest.fixture(scope="module")
def messages(sf0001):
    t = pq.read_table(f"{sf0001}/log_messages.parquet")
    # Redeliver the first 40 rows again at the end, as a broker would after a lost ack.
    return pa.concat_tables([t, t.slice(0, 40)])


def _without_time(rows, key="msg_id"):
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != "ingestion_time") for r in rows}


def test_ingest_stream_equals_batch_across_restart(spark, messages, scratch):
    n = messages.num_rows
    landing = os.path.join(scratch, "landing")
    base = os.path.join(scratch, "run")
    tables, dead, counters, ckpt = (os.path.join(base, p) for p in ("tables", "dead", "counters", "ckpt"))
    store.create_shard_tables(spark, tables)
    _land(landing, messages, [(0, (0, 100)), (1, (100, 200)), (2, (200, 300))])
    each = lambda: jobs.message_stream(spark, landing, 1)  # one file per batch
    jobs.run_ingest_stream(spark, each(), tables, dead, counters, ckpt)
    _land(landing, messages, [(3, (300, n - 40)), (4, (n - 40, n))])
    jobs.run_ingest_stream(spark, each(), tables, dead, counters, ckpt)
    # A third start with nothing new adds nothing.
    jobs.run_ingest_stream(spark, each(), tables, dead, counters, ckpt)

    batch_input = spark.read.schema(LOG_MESSAGES).parquet(landing)
    expected = _without_time(ops.stored_records(batch_input).collect())
    got_rows = store.read_shards(spark, tables).select(*ops.RECORD_COLUMNS).collect()
    assert len(got_rows) == len(expected)
    assert _without_time(got_rows) == expected
    dead_ids = {r.msg_id for r in spark.read.parquet(dead).collect()}
    assert dead_ids == {r.msg_id for r in ops.dead_letter_records(batch_input).collect()}
    totals = spark.read.parquet(counters).agg(F.sum("stored"), F.sum("parse_errors"), F.sum("messages")).first()
    want = ops.ingest_counters(batch_input).first()
    assert (totals[0], totals[1], totals[2]) == (want.stored, want.parse_errors, want.messages)
    assert spark.read.parquet(counters).select("batch_id").distinct().count() >= 5


def test_batches_are_admitted_by_size(spark, messages, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, messages, [(i, (i * 20, i * 20 + 20)) for i in range(12)])
    size = max(os.path.getsize(os.path.join(landing, f)) for f in os.listdir(landing))
    for limit, least, most in ((1 << 30, 1, 1), (4 * size, 2, 4)):
        out = os.path.join(scratch, f"out-{limit}")
        jobs.run_stream_source(spark, jobs.message_stream(spark, landing, limit), out, os.path.join(scratch, f"ckpt-{limit}"))
        assert least <= len([f for f in os.listdir(out) if f.startswith("batch_id")]) <= most
        assert spark.read.parquet(out).count() == len(set(messages.column("msg_id").to_pylist()[:240]))


def test_redelivery_after_months_reads_only_its_own_day(spark, scratch, monkeypatch):
    seen = SeenMessages(os.path.join(scratch, "seen"))
    batch = lambda *rows: spark.createDataFrame(rows, "msg_id long, day string").selectExpr("msg_id", "CAST(day AS timestamp) AS publish_time")
    ids = lambda rows, n: sorted(r.msg_id for r in seen.new_only(batch(*rows), n).collect())
    old = [(1, "2024-01-01"), (2, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-02")]
    assert ids(old, 0) == ids(old, 0) == [1, 2, 3]  # the second time as a replay
    for n in range(1, 5):
        assert ids([(10 + n, f"2024-02-0{n}")], n) == [10 + n]
    read = []
    real = type(spark.read).parquet
    monkeypatch.setattr(type(spark.read), "parquet", lambda self, *paths: read.extend(paths) or real(self, *paths))
    assert ids([(2, "2024-01-01"), (99, "2024-06-01")], 5) == [99]
    assert [path.rsplit("/", 2)[1:] for path in read] == [["day=2024-01-01", "batch_id=0"]]


def test_stream_source_and_archive_keep_each_message_once(spark, messages, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, messages, [(0, (0, 200)), (1, (200, messages.num_rows))])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        jobs.run_stream_source(spark, jobs.message_stream(spark, landing), out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == got.select("msg_id").distinct().count() == len(set(messages.column("msg_id").to_pylist()))
    arch, arch_ckpt = os.path.join(scratch, "archive"), os.path.join(scratch, "arch_ckpt")
    jobs.run_archive(spark, jobs.message_stream(spark, landing), arch, arch_ckpt)
    a = spark.read.parquet(arch)
    assert a.count() == got.count()
    assert set(a.columns) >= {"msg_id", "value", "source", "route", "arrival_date"}


def test_streaming_error_rate_and_incidents_equal_batch(spark, sf001, scratch):
    """The last third arrives after a restart."""
    landing = os.path.join(scratch, "landing")
    buckets_root, out, ckpt = (os.path.join(scratch, p) for p in ("buckets", "incidents", "ckpt"))
    t = pq.read_table(f"{sf001}/log_messages.parquet")
    step = t.num_rows // 3 + 1
    parts = [(i, (i * step, min(t.num_rows, (i + 1) * step))) for i in range(3)]
    for landed in (parts[:2], parts[2:]):
        _land(landing, t, landed)
        jobs.run_incident_stream(spark, jobs.message_stream(spark, landing), buckets_root, out, ckpt)
    counts = jobs.error_rate_table(buckets_root).read(spark)
    streamed = {(r.project_id, r.window_start): (r.errors, r.total) for r in counts.collect()}
    records = ops.stored_records(read_table(spark, sf001, "log_messages"), ["timestamp", "severity", "project_id"])
    buckets = metrics.error_rate(records, ["project_id"])
    batch = {(r.project_id, r.window_start): (r.errors, r.total) for r in buckets.collect()}
    assert streamed == batch
    got = sorted(map(str, jobs.read_incidents(spark, out).collect()))
    assert got and got == sorted(map(str, alerts.error_rate_incidents(buckets, ["project_id"], jobs.AS_OF).collect()))


def test_replayed_and_late_counts(spark, scratch):
    """A replayed batch counts once; a late record corrects its minute."""
    table = jobs.error_rate_table(os.path.join(scratch, "buckets"))
    counts = lambda *rows: spark.createDataFrame(rows, "project_id string, minute string, errors long, total long").selectExpr(
        "project_id", "cast(minute AS timestamp) AS window_start", "errors", "total")
    assert table.read(spark).count() == 0
    first = counts(("a", "2024-01-01 10:00:00", 1, 2), (None, "2024-01-01 10:00:00", 0, 1), ("a", "2024-01-02 10:00:00", 0, 5))
    late = counts(("a", "2024-01-01 10:00:00", 1, 1))
    for fresh, batch in ((first, 0), (first, 0), (late, 1), (late, 1)):
        table.add(fresh, batch)
    got = {(r.project_id, r.window_start.day): (r.errors, r.total) for r in table.read(spark).collect()}
    assert got == {("a", 1): (2, 3), (None, 1): (0, 1), ("a", 2): (0, 5)}


def test_archive_expires_and_still_grows(spark, messages, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "archive", "ckpt"))
    half = messages.num_rows // 2
    _land(landing, messages, [(0, (0, half))])
    jobs.run_archive(spark, jobs.message_stream(spark, landing), out, ckpt)
    rows = lambda: {r.msg_id: (r.source, r.arrival_date, bytes(r.value)) for r in jobs.read_archive(spark, out).collect()}
    before = rows()
    days = sorted({day for _, day, _ in before.values()})
    as_of = days[len(days) // 2]
    report = jobs.expire_archive(spark, out, str(as_of), 1).collect()
    assert rows() == before and sum(r.messages for r in report) > 0
    assert jobs.expire_archive(spark, out, str(as_of), 1, delete=True).count() == len(report)
    kept = {k: v for k, v in before.items() if v[1] >= as_of}
    assert rows() == kept
    assert jobs.expire_archive(spark, out, str(as_of), 1, delete=True).count() == 0
    _land(landing, messages, [(1, (half, messages.num_rows))])
    jobs.run_archive(spark, jobs.message_stream(spark, landing), out, ckpt)
    new = set(messages.column("msg_id").to_pylist()[half:]) - set(before)
    assert set(rows()) == set(kept) | new


def test_archive_of_another_process_expires(spark, messages, scratch, monkeypatch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "archive", "ckpt"))
    _land(landing, messages, [(0, (0, 200))])
    jobs.run_archive(spark, jobs.message_stream(spark, landing), out, ckpt)
    monkeypatch.setattr(files, "_OWNED_ROOTS", set())  # as in a new process
    paths = lambda: {os.path.join(d, f) for d, _, names in os.walk(out) for f in names if "_deleted" not in d}
    before, all_rows = paths(), jobs.read_archive(spark, out).count()
    days = sorted({r.arrival_date for r in jobs.read_archive(spark, out).collect()})
    for day in (days[len(days) // 3], days[len(days) // 2], days[len(days) // 3]):
        gone = sum(r.messages for r in jobs.expire_archive(spark, out, str(day), 1, delete=True).collect())
        left = jobs.read_archive(spark, out)
        all_rows -= gone
        assert left.count() == all_rows and left.where(F.col("arrival_date") < F.lit(day)).count() == 0
    assert gone == 0 and paths() == before
    # Late messages of a deleted day are new ones: they stay until the next deletion.
    _land(landing, messages, [(1, (200, messages.num_rows))])
    jobs.run_archive(spark, jobs.message_stream(spark, landing), out, ckpt)
    new = set(messages.column("msg_id").to_pylist()[200:]) - set(messages.column("msg_id").to_pylist()[:200])
    assert jobs.read_archive(spark, out).count() == all_rows + len(new)


def test_published_calls_are_stored_once_across_a_restart(spark, sf0001, scratch):
    landing, tables, dead, counters, ckpt = (os.path.join(scratch, p) for p in ("landing", "tables", "dead", "counters", "ckpt"))
    store.create_shard_tables(spark, tables)
    calls = read_table(spark, sf0001, "app_log_calls").distinct()
    for part in ("call_id % 2 = 0", "true", "true"):
        publish(spark, calls.where(part), landing)
        jobs.run_ingest_stream(spark, jobs.published_stream(spark, landing), tables, dead, counters, ckpt, unique="digest")
    stored = store.read_shards(spark, tables).select("timestamp", "severity", "project_id", "span_id", "resource_type").collect()
    want = (calls.select("called_at", resolved_level(), "project_id", span_id_for("call_id"), F.lit("cloud_run_revision"))).collect()
    assert sorted(map(repr, map(tuple, stored))) == sorted(map(repr, map(tuple, want)))


def test_ingest_sink_replay_adds_nothing(spark, sf0001, scratch):
    """A batch replayed after its data landed but before its commit marker was written."""
    base = os.path.join(scratch, "sink")
    tables, dead, counters, ckpt = (os.path.join(base, p) for p in ("tables", "dead", "counters", "ckpt"))
    store.create_shard_tables(spark, tables)
    jobs.prepare_streaming(spark)
    msgs = read_table(spark, sf0001, "log_messages").dropDuplicates(["msg_id"])
    first, second = msgs.randomSplit([0.5, 0.5], seed=7)
    first, second = first.cache(), second.cache()
    sink = jobs.IngestSink(spark, tables, dead, counters, ckpt)
    sink(first, 0)
    sink(first, 0)  # already committed: skipped
    # Batch 1 stops after its data was written: started marker and data, no commit marker.
    files.touch(spark, os.path.join(ckpt, "sink", "started-1"))
    jobs.write_batch(spark, second, tables, dead)
    sink(second, 1)
    stored = store.read_shards(spark, tables)
    assert stored.count() == stored.select("msg_id").distinct().count()
    expected = ops.stored_records(msgs).count()
    assert stored.count() == expected
    dead_rows = spark.read.parquet(dead)
    assert dead_rows.count() == dead_rows.select("msg_id").distinct().count() == ops.dead_letter_records(msgs).count()
    per_batch = {r.batch_id: r.messages for r in spark.read.parquet(counters).collect()}
    assert per_batch == {0: first.count(), 1: second.count()}


def test_streaming_entries_over_time_equals_batch(spark, messages, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, messages, [(0, (0, 150)), (1, (150, messages.num_rows))])
    table, ckpt = jobs.entries_table(os.path.join(scratch, "entries")), os.path.join(scratch, "ckpt")
    jobs.run_counts(spark, jobs.message_stream(spark, landing), jobs.entry_counts, table, ckpt)
    streamed = {(r.project_id, r.resource_type, r.window_start): r.entries
                for r in table.read(spark).collect()}
    records = ops.stored_records(spark.read.schema(LOG_MESSAGES).parquet(landing),
                                 ["timestamp", "project_id", "resource_type"])
    batch = {(r.project_id, r.resource_type, r.window_start): r.entries
             for r in metrics.entry_counts(records, ["project_id", "resource_type"]).collect()}
    assert streamed == batch


def test_ingest_batch_latency_totals(spark, sf0001):
    got = jobs.ingest_batch_latency(spark, sf0001).collect()
    msgs = read_table(spark, sf0001, "log_messages")
    want = ops.ingest_counters(msgs).first()
    assert sum(r.messages for r in got) == want.messages
    assert sum(r.stored for r in got) == want.stored
    size = msgs.dropDuplicates(["msg_id"]).selectExpr("sum(octet_length(data))").first()[0]
    assert sum(r.payload_bytes for r in got) == size
    assert all(r.latency_p50_s <= r.latency_p95_s <= r.latency_max_s for r in got)
