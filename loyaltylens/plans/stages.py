"""Shared stages of the analyses: sources -> cohort -> extract -> cleaned sessions -> features.

Global statistics (winsor bounds, the savings-per-km range, score ranges) act as
barriers, so the reused intermediates are materialized in the session's shared
checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.operators import cleaning, cohort, extract, features, scoring, segmentation
from loyaltylens.operators.segment_model import SegmentModel
from loyaltylens.session import checkpoint_dir, store
from loyaltylens.sources.tables import Sources, scan_tables

OUTPUT_DIR_CONF = "spark.loyaltylens.outputDir"


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a named written result.

    The configured output folder, else a folder under the session's shared
    checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "loyaltylens-output")
    return os.path.join(base, name)


@dataclass
class Stages:
    """Builds each stage once per analysis run and reuses it.

    With ``snapshots`` (dates), every stage holds the users as they stood on each of these dates:
    sessions that start on or after a date have no effect on its rows. ``user_id`` is then a
    struct of ``snapshot`` and ``user_id``, and whatever is fitted is fitted for each date. The
    sources are still joined only once.
    """

    spark: SparkSession
    data_dir: str
    since: str = cohort.DEFAULT_CUTOFF
    more_than: int = cohort.DEFAULT_MORE_THAN
    # A report that reads the extract once doesn't store it.
    single_pass: bool = False
    # Sessions to use in place of the stored table.
    sessions: DataFrame | None = None
    snapshots: Sequence[str] = ()
    # Users to leave out of the cohort, and what an earlier run fitted, for use in place of a new fit.
    except_users: DataFrame | None = None
    fitted: SegmentModel | None = None

    def __post_init__(self):
        self._cache: dict[str, DataFrame] = {}
        self._src: Sources | None = None
        self.by = "user_id.snapshot" if self.snapshots else None

    @property
    def src(self) -> Sources:
        if self._src is None:
            found = scan_tables(self.spark, self.data_dir)
            self._src = replace(found, sessions=self.sessions) if self.sessions is not None else found
        return self._src

    def _memo(self, key, build, keep=False):
        if key not in self._cache:
            df = build()
            self._cache[key] = store(df) if keep else df
        return self._cache[key]

    def scoped(self) -> DataFrame:
        def build():
            rows = cohort.scope_sessions(self.src.sessions, self.since)
            return rows.where(F.col("session_start") < cohort.cutoff_literal(max(self.snapshots))) if self.snapshots else rows

        return self._memo("scoped", build)

    def cohort(self) -> DataFrame:
        def build():
            rows = self.scoped().select("user_id", "session_start")
            found = cohort.active_cohort(cohort.at_snapshots(rows, self.snapshots) if self.snapshots else rows, self.more_than)
            return found if self.except_users is None else found.join(self.except_users, "user_id", "left_anti")

        return self._memo("cohort", build, keep=bool(self.snapshots) or self.sessions is not None)

    def profiles(self) -> DataFrame:
        """The cohort's rows of ``users``, one per user."""
        def build():
            if not self.snapshots:
                return cohort.cohort_sessions(self.src.users, self.cohort())
            who = self.cohort().select(F.col("user_id").alias("member"), F.col("user_id.user_id").alias("user_id"))
            return who.join(self.src.users, "user_id").drop("user_id").withColumnRenamed("member", "user_id")

        # Cohort and users meet at one row per user. The sessions then join once, and
        # adaptive execution can split a user who has very many of them.
        return self._memo("profiles", build, keep=True)

    def _joined(self) -> DataFrame:
        if not self.snapshots:
            src = self.src
            return extract.session_extract(self.scoped(), self.profiles(), src.flights, src.hotels, self.single_pass)
        members = self.cohort().select("user_id.user_id").distinct()
        users = store(cohort.cohort_sessions(self.src.users, members))
        rows = extract.session_extract(self.scoped(), users, self.src.flights, self.src.hotels)
        return cohort.cohort_sessions(cohort.at_snapshots(rows, self.snapshots), self.cohort())

    def extract(self) -> DataFrame:
        return self._memo("extract", self._joined, keep=not self.single_pass)

    def repaired(self) -> DataFrame:
        return self._memo("repaired", lambda: cleaning.quality_flags(cleaning.repair_nights(self.extract())))

    def measures(self) -> DataFrame:
        """The repaired sessions with only those columns that features are built from.

        Features take several passes over the sessions. The texts and dates of the extract,
        most of its volume, are neither shuffled nor written for them.
        """
        def build():
            return cleaning.quality_flags(cleaning.repair_nights(self._joined())).select(*features.SESSION_INPUTS)

        return self._memo("measures", build, keep=True)

    def bounds(self) -> DataFrame:
        if self.fitted:
            return self.fitted.bounds
        rows = self.repaired if "extract" in self._cache else self.measures
        return self._memo("bounds", lambda: cleaning.fit_winsor_bounds(rows(), by=self.by), keep=True)

    def cleaned(self) -> DataFrame:
        """The whole session table, cleaned, flagged and winsorized."""
        return self._memo("cleaned", lambda: cleaning.apply_winsor(self.repaired(), self.bounds(), by=self.by), keep=True)

    def clipped(self) -> DataFrame:
        """What ``cleaned`` holds in the columns that features are built from."""
        return self._memo("clipped", lambda: cleaning.apply_winsor(self.measures(), self.bounds(), by=self.by))

    def trips(self) -> DataFrame:
        return self._memo("trips", lambda: features.trip_rollup(self.clipped()), keep=True)

    def flight_users(self) -> DataFrame:
        return self._memo("flight_users", lambda: features.user_flight_features(self.trips()))

    def discount_users(self) -> DataFrame:
        return self._memo("discount_users", lambda: features.discount_ratios(self.flight_users()), keep=True)

    def hotel_users(self) -> DataFrame:
        return self._memo("hotel_users", lambda: features.user_hotel_features(self.trips()), keep=True)

    def session_users(self) -> DataFrame:
        return self._memo("session_users", lambda: features.user_session_features(self.clipped()), keep=True)

    def user_features(self) -> DataFrame:
        ads_range = self.fitted.ads_range if self.fitted else None
        build = lambda: features.user_feature_table(self.clipped(), self.trips(), self.profiles(), ads_range, self.by)
        return self._memo("user_features", build, keep=True)

    def perk_inputs(self) -> DataFrame:
        return self._memo("perk_inputs", lambda: scoring.perk_inputs(self.cohort(), self.user_features()), keep=True)

    def perks(self) -> DataFrame:
        """Per cohort user: score inputs, ungated and gated scores, and both perk choices."""
        return self._memo("perks", lambda: scoring.final_assignment(self.perk_inputs(), by=self.by), keep=True)

    def scaled(self) -> DataFrame:
        """Standardized features of set B (which contains set A), one row per user."""
        return self._memo(
            "scaled",
            lambda: segmentation.standard_scale(self.user_features(), segmentation.FEATURE_SET_B),
            keep=True,
        )

    def segments(self, k: int = 4, seed: int = 42, n_init: int = 10) -> DataFrame:
        """k-means labels on standardized set A, best of ``n_init`` runs."""
        def build():
            labels, self.chosen_run = segmentation.kmeans_segments(self.scaled(), segmentation.FEATURE_SET_A, k, seed, n_init)
            return labels

        return self._memo(f"segments_{k}_{seed}_{n_init}", build, keep=True)

    def segment_model(self) -> SegmentModel:
        """All that labelling another user takes: the labels' centres, and what their features were fitted with."""
        self.segments()
        ranges = features.fit_minmax(self.discount_users(), ["ADS_per_km"])
        scaling = segmentation.fit_standard(self.user_features(), segmentation.FEATURE_SET_A)
        return SegmentModel(segmentation.FEATURE_SET_A, self.bounds(), ranges, scaling, self.chosen_run.centers.tolist())

    def segmented_users(self) -> DataFrame:
        """User features with the segment label and both perk choices; one row per segmented user."""
        def build():
            perks = self.perks().select("user_id", "assigned_perk", "assigned_perk_final", *scoring.PERK_ORDER)
            return self.user_features().join(self.segments(), "user_id").join(perks, "user_id", "left")

        return self._memo("segmented_users", build, keep=True)
