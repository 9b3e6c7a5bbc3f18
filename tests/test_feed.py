"""Feed loads: restart safety of the batch loader and the streams, and upsert idempotence."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loyaltylens.operators import cohort as cohort_ops
from loyaltylens.plans.stages import OUTPUT_DIR_CONF
from loyaltylens.sources.tables import read_table
from loyaltylens.streaming import feed


@pytest.fixture()
def out_dir(spark):
    d = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    spark.conf.set(OUTPUT_DIR_CONF, d)
    yield d
    spark.conf.unset(OUTPUT_DIR_CONF)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batch_audit_resumes_without_loss_or_repeat(spark, data_root, out_dir):
    data = os.path.join(data_root, "odd")
    stopped = os.path.join(out_dir, "stopped")
    feed.load_feed_batches(spark, data, stopped, max_batches=3)
    assert spark.read.parquet(os.path.join(stopped, "_commits")).count() == 3
    feed.load_feed_batches(spark, data, stopped)
    whole = os.path.join(out_dir, "whole")
    feed.load_feed_batches(spark, data, whole)
    assert _rows(spark.read.parquet(os.path.join(stopped, "_commits"))) == _rows(spark.read.parquet(os.path.join(whole, "_commits")))
    assert _rows(spark.read.parquet(os.path.join(stopped, "store"))) == _rows(spark.read.parquet(os.path.join(whole, "store")))
    raw = feed.read_feed(spark, data)
    audit = spark.read.parquet(os.path.join(whole, "_commits"))
    assert audit.agg(F.sum("rows_read")).first()[0] == raw.count()


def test_load_stopped_before_its_commit_is_repeated(spark, data_root, out_dir, monkeypatch):
    data = os.path.join(data_root, "odd")
    base, whole = os.path.join(out_dir, "broken"), os.path.join(out_dir, "unbroken")
    feed.load_feed_batches(spark, data, base, max_batches=2)

    def fail(parsed):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(feed, "batch_counts", fail)
        with pytest.raises(RuntimeError):
            feed.load_feed_batches(spark, data, base)
    assert spark.read.parquet(os.path.join(base, "_commits")).count() == 2
    feed.load_feed_batches(spark, data, base)
    feed.load_feed_batches(spark, data, base)
    feed.load_feed_batches(spark, data, whole)
    for part in ("_commits", "store"):
        assert _rows(spark.read.parquet(os.path.join(base, part))) == _rows(spark.read.parquet(os.path.join(whole, part)))


def test_jobs_of_a_load_do_not_grow_with_its_batches(spark, data_root, out_dir):
    data, tracker = os.path.join(data_root, "odd"), spark.sparkContext.statusTracker()

    def jobs(group, n):
        spark.sparkContext.setJobGroup(group, group)
        feed.load_feed_batches(spark, data, os.path.join(out_dir, group), max_batches=n)
        return len(tracker.getJobIdsForGroup(group))

    try:
        assert jobs("all-batches", None) <= jobs("two-batches", 2) + 2
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_feed_ingest_splits_valid_and_quarantined(spark, data_root, out_dir):
    data = os.path.join(data_root, "odd")
    valid = feed.feed_ingest(spark, data)
    raw = feed.read_feed(spark, data)
    quarantine_dirs = [os.path.join(r, "quarantine") for r, ds, _ in os.walk(out_dir) if "quarantine" in ds]
    bad = spark.read.parquet(quarantine_dirs[0])
    assert valid.count() + bad.count() == raw.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert valid.where(F.col("user_id").isNull() | F.col("session_start").isNull()).count() == 0


def test_upsert_is_idempotent_and_keeps_one_row_per_session(spark, data_root, out_dir):
    data = os.path.join(data_root, "odd")
    first = feed.feed_upsert_sessions(spark, data)
    second = feed.feed_upsert_sessions(spark, data)
    assert first.count() == first.select("session_id").distinct().count()
    assert _rows(first) == _rows(second)
    sessions = read_table(spark, data, "sessions")
    untouched = sessions.dropDuplicates(["session_id"]).join(
        feed.valid_feed(feed.parse_feed(feed.read_feed(spark, data))).select("session_id"), "session_id", "left_anti"
    )
    assert set(map(tuple, untouched.collect())) <= set(map(tuple, first.select(*untouched.columns).collect()))


def test_stream_active_cohort_equals_batch_and_survives_restart(spark, data_root, out_dir):
    data = os.path.join(data_root, "sf0.001")
    batch = cohort_ops.active_cohort(cohort_ops.scope_sessions(read_table(spark, data, "sessions")))
    first = feed.stream_active_cohort(spark, data)
    again = feed.stream_active_cohort(spark, data)
    assert _rows(first) == _rows(batch) == _rows(again)


def test_stream_user_activity_counts_distinct_sessions(spark, data_root, out_dir):
    data = os.path.join(data_root, "odd")
    got = feed.feed_stream_user_activity(spark, data)
    valid = feed.valid_feed(feed.parse_feed(feed.read_feed(spark, data)))
    expected = valid.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"), F.min("session_start").alias("first_start"),
        F.max("session_start").alias("last_start"), F.count_distinct("batch_id").alias("batches"),
    )
    assert _rows(got) == _rows(expected)
    assert _rows(feed.feed_stream_user_activity(spark, data)) == _rows(expected)


def test_quarantine_summary_counts_every_invalid_row(spark, data_root):
    data = os.path.join(data_root, "odd")
    summary = feed.feed_quarantine_summary(spark, data)
    invalid = feed.parse_feed(feed.read_feed(spark, data)).where(~F.col("is_valid")).count()
    assert summary.agg(F.sum("rows")).first()[0] == invalid
    assert summary.where(F.col("reason").isNull()).count() == 0
