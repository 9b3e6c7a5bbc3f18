"""How rewards and segments change: with newer sessions, and over past dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.operators import cohort, trips
from loyaltylens.operators.segment_model import label_users, load_segment_model
from loyaltylens.plans.stages import Stages, output_dir
from loyaltylens.session import store
from loyaltylens.sources.tables import scan_tables
from loyaltylens.sources.versions import write_version
from loyaltylens.streaming.feed import feed_upsert_sessions

SNAPSHOTS = ("2023-05-01", "2023-06-01", "2023-07-01", "2023-08-01")


def _before_and_after(spark: SparkSession, data_dir: str) -> tuple[Stages, DataFrame]:
    """The stages over the sessions loaded so far, each once, and the sessions with the feed merged in.

    Copies only raise a user's number of sessions. They are therefore looked for among the users
    who have enough sessions with them, and the sessions of all others aren't shuffled. The
    result is stored, since both the cohort and its features are built from it.
    """
    rows = cohort.scope_sessions(scan_tables(spark, data_dir).sessions)
    sessions = cohort.cohort_sessions(rows, cohort.active_cohort(rows)).dropDuplicates(["session_id"])
    return Stages(spark, data_dir, sessions=store(sessions)), feed_upsert_sessions(spark, data_dir)


def compare_assignments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Who joined, left, changed or kept a perk between two results with ``assigned_perk_final``."""
    old = before.select("user_id", F.col("assigned_perk_final").alias("perk_before"), F.lit(True).alias("was"))
    new = after.select("user_id", F.col("assigned_perk_final").alias("perk_after"), F.lit(True).alias("is"))
    change = (
        F.when(F.col("was").isNull(), "joined")
        .when(F.col("is").isNull(), "left")
        .when(F.col("perk_before").eqNullSafe(F.col("perk_after")), "kept")
        .otherwise("changed")
    )
    return old.join(new, "user_id", "full").select("user_id", "perk_before", "perk_after", change.alias("change"))


def reward_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassigns all perks with the session feed and lists who joins, leaves, changes or keeps one.

    The new perks are stored as the current version of ``refreshed_perks`` in the output folder.
    """
    before, sessions = _before_and_after(spark, data_dir)
    after = Stages(spark, data_dir, sessions=sessions).perks()
    stored = write_version(after.select("user_id", "assigned_perk_final"), output_dir(spark, "refreshed_perks"))
    return compare_assignments(before.perks(), stored)


def segment_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels the users who join the cohort with the session feed by the segmentation fitted before it.

    The segmentation is stored and read back with the bounds, ranges and scaling it was fitted
    with. Nothing is fitted again, so other new users never change a user's label.
    """
    before, sessions = _before_and_after(spark, data_dir)
    folder = output_dir(spark, "segment_model")
    before.segment_model().save(folder)
    model = load_segment_model(spark, folder)
    new = Stages(spark, data_dir, sessions=sessions, except_users=before.cohort().select("user_id"), fitted=model)
    return label_users(new.user_features(), model)


def perk_history(spark: SparkSession, data_dir: str, snapshots: Sequence[str] = SNAPSHOTS) -> DataFrame:
    """The final perk of each cohort user as it would have stood on past dates.

    Only sessions that start before a date count for it. All dates are computed in one run.
    """
    perks = Stages(spark, data_dir, snapshots=snapshots).perks()
    return perks.select("user_id.snapshot", "user_id.user_id", "assigned_perk_final")


def trip_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every trip was booked, whether and how early it was cancelled, and its value."""
    src = scan_tables(spark, data_dir)
    return trips.trip_outcomes(src.sessions, src.flights, src.hotels)
