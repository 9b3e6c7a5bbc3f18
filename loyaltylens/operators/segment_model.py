"""A fitted segmentation that is stored, and labels users who come later without a new fit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.operators.segmentation import apply_standard
from loyaltylens.sources.versions import read_current, write_version

_SCHEMA = "part string, name string, position int, numbers array<double>"


@dataclass
class SegmentModel:
    """What a segmentation was fitted with; a few dozen numbers for any amount of data."""

    cols: Sequence[str]
    bounds: DataFrame  # column_name, lower, upper: how session measures are clipped
    ads_range: DataFrame  # one row: the range of savings per km
    scaling: DataFrame  # one row: mean and deviation of each feature
    centers: list[list[float]]  # in the order of the labels

    def save(self, folder: str) -> None:
        """Stores the model as the current version in ``folder``."""
        spark = self.bounds.sparkSession
        rows = [("bounds", r["column_name"], i, [r["lower"], r["upper"]]) for i, r in enumerate(self.bounds.collect())]
        for part, fitted in (("ads_range", self.ads_range), ("scaling", self.scaling)):
            rows += [(part, name, i, [x]) for i, (name, x) in enumerate(fitted.first().asDict().items())]
        rows += [("cols", name, i, None) for i, name in enumerate(self.cols)]
        rows += [("centers", None, i, center) for i, center in enumerate(self.centers)]
        write_version(spark.createDataFrame(rows, _SCHEMA).coalesce(1), folder)


def load_segment_model(spark: SparkSession, folder: str) -> SegmentModel:
    """The current version of the model stored in ``folder``."""
    parts: dict[str, list] = {p: [] for p in ("bounds", "ads_range", "scaling", "cols", "centers")}
    for part, name, _, numbers in read_current(spark, folder).orderBy("part", "position").collect():
        parts[part].append((name, numbers))

    def one_row(part: str) -> DataFrame:
        return spark.range(1).select(*[F.lit(x[0]).cast("double").alias(name) for name, x in parts[part]])

    bounds = spark.createDataFrame([(n, *x) for n, x in parts["bounds"]], "column_name string, lower double, upper double")
    cols = [name for name, _ in parts["cols"]]
    return SegmentModel(cols, bounds, one_row("ads_range"), one_row("scaling"), [x for _, x in parts["centers"]])


def label_users(users: DataFrame, model: SegmentModel) -> DataFrame:
    """``user_id``, ``segment`` and the distances to all centres, in the order of their labels.

    The nearest centre gives the label, the lowest one on a tie. A missing feature counts as its
    mean in the fit. Each row follows from its own features and the model alone.
    """
    scaled = apply_standard(users, model.scaling, model.cols)
    distances = [
        F.sqrt(sum(((F.col(c) - F.lit(x)) * (F.col(c) - F.lit(x)) for c, x in zip(model.cols, center, strict=True)), F.lit(0.0)))
        for center in model.centers
    ]
    found = scaled.select("user_id", (F.array(*distances) if distances else F.lit(None).cast("array<double>")).alias("distances"))
    return found.select("user_id", (F.array_position("distances", F.array_min("distances")) - 1).alias("segment"), "distances")
