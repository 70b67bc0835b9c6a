"""Segment cards with k-means on payment count, payment amount and channel mix.

MLlib's k-means is initialised randomly. This one is initialised from the quantile bins of each feature,
as an analyst might segment by hand, so its result is deterministic and never worse than those baselines.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    from_json,
    get,
    lit,
    ln,
    log1p,
    posexplode,
    stddev_pop,
    struct,
    zeroifnull,
)

from swipewatch.operators.hot_keys import KeySplit, running_count
from swipewatch.sources.folders import materialize
from swipewatch.sources.tables import literal_table

FEATURES = ("log_payments", "mean_log_amount", "web_share", "atm_share")
MAX_PASSES = 1000

# A run has converged when an iteration reduces its inertia by less than this fraction.
_MIN_GAIN = 1e-5
# A standard deviation below this is floating-point noise in a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-12
_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)

Centres = Sequence[Sequence[float]]


def card_features(payments: DataFrame) -> DataFrame:
    """Compute each card's number of `payments` and its `FEATURES`."""
    return payments.groupBy("card_key").agg(
        count("*").alias("payments"),
        ln(count("*")).alias("log_payments"),
        avg(log1p("amount")).alias("mean_log_amount"),
        (count_if(col("channel") == "WEB") / count("*")).alias("web_share"),
        (count_if(col("channel") == "ATM") / count("*")).alias("atm_share"),
    )


@dataclass(frozen=True)
class Segments:
    """A fitted k-means model: scaling parameters for the `FEATURES` and the standardised centre of each segment."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Centres

    @classmethod
    def fit(cls, cards: DataFrame, k: int = 4) -> "Segments":
        """Cluster materialized `card_features` into `k` segments, or one per distinct feature vector if fewer.

        Raises:
            ArithmeticError: The centres have not converged after `MAX_PASSES` iterations.
        """
        moments = (
            array(*(zeroifnull(moment(name)) for name in FEATURES))
            for moment in (avg, stddev_pop)
        )
        n_cards, means, stddevs = cards.agg(count("*"), *moments).first()
        single_cluster = cls(means, stddevs, [[0.0] * len(FEATURES)])
        if max(stddevs) < _CONSTANT_FEATURE_TOLERANCE:
            return single_cluster
        points = materialize(single_cluster._standardised(cards), "points")
        return replace(
            single_cluster,
            centres=sorted(
                _fit_kmeans(points, _init_quantile_centres(points, n_cards, k), k)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segments":
        """Load a model written by `save`."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).json(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters and the centres as one JSON record."""
        literal_table(
            spark, [(self.means, self.deviations, self.centres)], _MODEL_SCHEMA
        ).write.json(path)

    def assign(self, cards: DataFrame) -> DataFrame:
        """Replace each card's `FEATURES` with `segment`, the index of the nearest centre."""
        points = self._standardised(cards).withColumn(
            "_nearest", _nearest(lit(self.centres), len(self.centres))
        )
        return points.withColumn("segment", col("_nearest.segment")).drop(
            "_nearest", *FEATURES
        )

    def _standardised(self, cards: DataFrame) -> DataFrame:
        scales = zip(FEATURES, self.means, self.deviations, strict=True)
        return cards.withColumns(
            {
                name: (
                    (col(name) - mean) / stddev
                    if stddev >= _CONSTANT_FEATURE_TOLERANCE
                    else lit(0.0)
                )
                for name, mean, stddev in scales
            }
        )


def _nearest(centres: Column, k: int) -> Column:
    """Return the squared `distance` to the nearest of up to `k` centres, and its index as `segment`."""

    def distance_struct(segment: int) -> Column:
        diffs = [
            col(name) - get(centres, segment)[index]
            for index, name in enumerate(FEATURES)
        ]
        distance = coalesce(sum(diff * diff for diff in diffs), lit(inf))
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    return array_min(array(*map(distance_struct, range(k))))


def _centroid() -> Column:
    return array(*map(avg, FEATURES)).alias("centre")


def _init_quantile_centres(points: DataFrame, n_points: int, k: int) -> list[Centres]:
    """Return one set of initial centres per feature: the centroids of its `k` quantile bins."""
    values = points.select("*", posexplode(array(*FEATURES)).alias("start", "value"))
    ranked = KeySplit.plan(values, ["start"], ["value", "card_key"]).running(
        values, place=running_count()
    )
    bins = sorted(
        ranked.groupBy("start", floor((col("place") - 1) * k / n_points))
        .agg(_centroid())
        .collect()
    )
    return [
        [row.centre for row in bins if row.start == feature_index]
        for feature_index in range(len(FEATURES))
    ]


def _fit_kmeans(
    points: DataFrame, initial_centres: Sequence[Centres], k: int
) -> Centres:
    """Run Lloyd's algorithm from all initialisations at once. Each iteration is one aggregation by run and centre."""
    nearest = _nearest(col("centres"), k)
    aggregates = [_centroid(), F.sum("nearest.distance").alias("scatter")]

    def assign_points(centre_sets: Sequence[Centres]) -> DataFrame:
        centres_literal = from_json(
            lit(json.dumps(centre_sets)), "array<array<array<double>>>"
        )
        return points.select(
            "*", posexplode(centres_literal).alias("start", "centres")
        ).withColumn("nearest", nearest)

    active = [(inf, centres) for centres in initial_centres]
    converged = []
    for _ in range(MAX_PASSES):
        runs, active = active, []
        groups = assign_points([centres for _, centres in runs]).groupBy(
            "start", "nearest.segment"
        )
        clusters = sorted(groups.agg(*aggregates).collect())
        for run_index, (prev_inertia, _) in enumerate(runs):
            run_clusters = [
                cluster for cluster in clusters if cluster.start == run_index
            ]
            inertia, centres = sum(cluster.scatter for cluster in run_clusters), [
                cluster.centre for cluster in run_clusters
            ]
            needs_centre = len(centres) < k and inertia > _CONSTANT_FEATURE_TOLERANCE
            if needs_centre:
                farthest = (
                    assign_points([centres])
                    .orderBy(desc("nearest.distance"), "card_key")
                    .first()
                )
                centres.append([farthest[name] for name in FEATURES])
            (
                active
                if needs_centre or inertia < prev_inertia * (1 - _MIN_GAIN)
                else converged
            ).append((inertia, centres))
        if not active:
            return min(converged)[1]
    raise ArithmeticError(f"the segment centres still move after {MAX_PASSES} passes")
