"""The raw session feed: parsing, quarantine, upserts, batch-by-batch loads and streaming views.

The feed arrives as text in daily batches. Parsing is pure column expressions.
Loads are restart-safe: every write either replaces exactly the slice it owns
(batches without a commit record, one micro-batch epoch) or is recorded in a commit log, so a job
stopped at any point and started again neither loses nor repeats a batch.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.functions.columns import (
    blank_to_null,
    normalize_bool,
    parse_double,
    parse_long,
    parse_timestamp,
    strip_text,
)
from loyaltylens.operators import cohort as cohort_ops
from loyaltylens.plans.stages import output_dir
from loyaltylens.sources.schemas import SESSION_FEED, SESSIONS
from loyaltylens.sources.tables import read_table, table_path
from loyaltylens.sources.versions import read_current, write_version

SESSION_COLUMNS = [f.name for f in SESSIONS.fields]
BOOL_COLUMNS = ["flight_discount", "hotel_discount", "flight_booked", "hotel_booked", "cancellation"]
LATE_AFTER_HOURS = 24
COMMIT_SCHEMA = (
    "batch_id long, rows_read long, rows_valid long, rows_quarantined long, distinct_sessions long, late_rows long"
)
# Most input that a stream takes into one micro-batch; a single larger file is still taken whole.
MAX_BYTES_PER_TRIGGER = 64 << 30


def _run_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Output folder of a stateful job, distinct per input location so runs never share state."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return output_dir(spark, f"{name}/{tag}")


def parse_feed(raw: DataFrame) -> DataFrame:
    """Types every feed field and adds ``is_valid`` and ``reason`` (null for valid rows).

    A row is valid when session_id is not blank, user_id is a whole number and
    session_start parses.
    """
    extra = [c for c in raw.columns if c not in SESSION_FEED.fieldNames()]
    typed = raw.select(
        *extra,
        "batch_id",
        "exported_at",
        F.col("session_id"),
        parse_long("user_id").alias("user_id"),
        blank_to_null("trip_id").alias("trip_id"),
        parse_timestamp("session_start").alias("session_start"),
        parse_timestamp("session_end").alias("session_end"),
        parse_long("page_clicks").alias("page_clicks"),
        *[normalize_bool(c).alias(c) for c in BOOL_COLUMNS[:2]],
        parse_double("flight_discount_amount").alias("flight_discount_amount"),
        parse_double("hotel_discount_amount").alias("hotel_discount_amount"),
        *[normalize_bool(c).alias(c) for c in BOOL_COLUMNS[2:]],
    )
    blank_id = F.coalesce(strip_text("session_id") == "", F.lit(True))
    reason = (
        F.when(blank_id, F.lit("blank session_id"))
        .when(F.col("user_id").isNull(), F.lit("user_id not a whole number"))
        .when(F.col("session_start").isNull(), F.lit("session_start unparseable"))
    )
    return typed.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with its declared all-text schema."""
    return read_table(spark, data_dir, "session_feed", SESSION_FEED)


def valid_feed(parsed: DataFrame) -> DataFrame:
    return parsed.where("is_valid").select("batch_id", "exported_at", *SESSION_COLUMNS)


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the feed; writes invalid rows with a reason to a quarantine table and valid typed rows."""
    parsed = parse_feed(read_feed(spark, data_dir))
    base = _run_dir(spark, "feed_ingest", data_dir)
    raw = read_feed(spark, data_dir)
    raw_cols = raw.columns
    bad = parse_feed(raw.withColumn("__raw", F.struct(*raw_cols)))
    bad = bad.where(~F.col("is_valid")).select("__raw.*", "reason")
    bad.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    valid_feed(parsed).write.mode("overwrite").parquet(os.path.join(base, "valid"))
    return spark.read.parquet(os.path.join(base, "valid"))


def newest_versions(feed_rows: DataFrame) -> DataFrame:
    """One row per session_id: the greatest batch, then the latest export.

    ``max_by`` is a partial aggregate, so repeated versions collapse before the shuffle.
    """
    order = F.struct("batch_id", "exported_at", F.xxhash64(*SESSION_COLUMNS).alias("__h"))
    return feed_rows.groupBy("session_id").agg(
        F.max_by(F.struct(*SESSION_COLUMNS), order).alias("__row")
    ).select("__row.*")


def upsert_sessions(base: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Sessions merged with the feed: the newest feed version wins, other sessions stay (copies once)."""
    newest = newest_versions(feed_rows)
    kept = base.dropDuplicates(["session_id"]).join(newest.select("session_id"), "session_id", "left_anti")
    return kept.select(*SESSION_COLUMNS).unionByName(newest.select(*SESSION_COLUMNS))


def feed_upsert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions table merged with the valid feed by session_id, stored as the current version.

    Both tables are read anew each time, so new sessions are found and repeating the merge
    changes nothing. ``merged_sessions`` finds the result, also from another process.
    """
    current = read_table(spark, data_dir, "sessions")
    merged = upsert_sessions(current, valid_feed(parse_feed(read_feed(spark, data_dir))))
    return write_version(merged, _run_dir(spark, "merged_sessions", data_dir))


def merged_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the last complete run of ``feed_upsert_sessions`` stored."""
    return read_current(spark, _run_dir(spark, "merged_sessions", data_dir))


def batch_counts(parsed: DataFrame) -> DataFrame:
    """Per batch: rows read, valid, quarantined, distinct valid sessions and late valid rows."""
    firsts = parsed.groupBy("batch_id").agg(F.min("exported_at").alias("__first"))
    late = F.col("is_valid") & (
        F.col("session_start") < F.col("__first") - F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    )
    flagged = parsed.join(firsts, "batch_id").withColumn("__late", late)
    return flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if("is_valid").cast("long").alias("rows_valid"),
        F.count_if(~F.col("is_valid")).cast("long").alias("rows_quarantined"),
        F.count_distinct(F.when(F.col("is_valid"), F.col("session_id"))).alias("distinct_sessions"),
        F.count_if("__late").cast("long").alias("late_rows"),
    )


def load_feed_batches(spark: SparkSession, data_dir: str, base: str, max_batches: int | None = None) -> None:
    """Appends all feed batches without a commit record to the typed store, exactly once.

    One write puts every pending batch into a partition of its own, and only then one file with
    all their commit records appears. A load that stops in between is repeated as a whole and
    replaces the partitions it left. ``max_batches`` loads the earliest pending batches only.
    Rows without a batch id belong to no batch and aren't loaded.
    """
    commits = os.path.join(base, "_commits")
    feed = read_feed(spark, data_dir).where(F.col("batch_id").isNotNull())
    started = _exists(spark, commits)
    done = {r["batch_id"] for r in _commits(spark, base).select("batch_id").collect()} if started else set()
    pending = sorted(r["batch_id"] for r in feed.select("batch_id").distinct().collect() if r["batch_id"] not in done)
    pending = pending[:max_batches]
    if started and not pending:
        return
    parsed = parse_feed(feed.where(F.col("batch_id").isin(pending)))
    # Rebalancing gives each batch few files and splits a very large batch over several tasks.
    (
        valid_feed(parsed)
        .hint("rebalance", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(os.path.join(base, "store"))
    )
    batch_counts(parsed).coalesce(1).write.mode("append").parquet(commits)


def _commits(spark: SparkSession, base: str) -> DataFrame:
    """Commit records; the declared schema also reads a log that a stopped load left without files."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(os.path.join(base, "_commits"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def feed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all batches that have no commit record yet and reports the counts of every batch."""
    base = _run_dir(spark, "feed_batch_audit", data_dir)
    load_feed_batches(spark, data_dir, base)
    return _commits(spark, base).orderBy("batch_id")


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, max_bytes: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Reads a stored table as a file stream with its declared schema."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _epoch_sink(out: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"epoch={epoch_id}"))

    return write


def _run_stream(spark: SparkSession, frame: DataFrame, mode: str, base: str) -> None:
    """Runs a stream over all available input with a checkpoint; each epoch replaces its own folder."""
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(1, spark.sparkContext.defaultParallelism)))
    try:
        q = (
            frame.writeStream.outputMode(mode)
            .option("checkpointLocation", os.path.join(base, "_checkpoint"))
            .foreachBatch(_epoch_sink(os.path.join(base, "epochs")))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def feed_stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user from the streamed feed: distinct sessions, first and last start, distinct batches.

    The stream keeps, per (user, session, batch), the earliest and latest start
    in its state store and emits updates; the result folds the updates of all
    epochs, so repeated rows and corrected versions of a session count once.
    """
    base = _run_dir(spark, "feed_stream_user_activity", data_dir)
    raw = stream_table(spark, data_dir, "session_feed", SESSION_FEED)
    keyed = valid_feed(parse_feed(raw)).groupBy("user_id", "session_id", "batch_id").agg(
        F.min("session_start").alias("first_start"), F.max("session_start").alias("last_start")
    )
    _run_stream(spark, keyed, "update", base)
    seen = spark.read.parquet(os.path.join(base, "epochs"))
    per_key = seen.groupBy("user_id", "session_id", "batch_id").agg(
        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start")
    )
    return per_key.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.count_distinct("batch_id").alias("batches"),
    )


def stream_active_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active cohort maintained from the sessions table read as a stream.

    The state store holds one running count per user; counts only grow, so the
    latest count of a user is the largest one any epoch emitted.
    """
    base = _run_dir(spark, "stream_active_cohort", data_dir)
    rows = stream_table(spark, data_dir, "sessions", SESSIONS)
    counts = cohort_ops.scope_sessions(rows).groupBy("user_id").agg(F.count(F.lit(1)).alias("session_count"))
    _run_stream(spark, counts, "update", base)
    latest = spark.read.parquet(os.path.join(base, "epochs")).groupBy("user_id").agg(
        F.max("session_count").alias("session_count")
    )
    return latest.where(F.col("session_count") > cohort_ops.DEFAULT_MORE_THAN).select(
        "user_id", F.col("session_count").cast("long")
    )


def feed_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed rows per batch and reason, with the distinct session ids involved."""
    bad = parse_feed(read_feed(spark, data_dir)).where(~F.col("is_valid"))
    return bad.groupBy("batch_id", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("session_id").alias("distinct_sessions")
    ).orderBy("batch_id", "reason")
