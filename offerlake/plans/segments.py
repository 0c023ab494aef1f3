"""Behavioural customer segments by k-means.

Each valid customer with a readable age and income is described by age,
income, total spend and completed offers, each standardized by its mean and
population standard deviation over those customers. MLlib's KMeans (with
k-means|| seeding) gives starting centroids; Lloyd steps then run until the
assignment is a fixed point: every centroid is the mean of its customers, and
every customer sits in the segment of its nearest centroid. Only the k centroids travel to the driver between steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.plans.customers import customer_metrics
from offerlake.sources import lake

FEATURES = ("age", "income", "total_spend", "offers_completed")
SEGMENTS = 5
#: A customer may stay in a segment whose squared distance exceeds the smallest by this share.
TIE = 1e-7
SEED = 7


def segment_features(clean_members: DataFrame, clean_events: DataFrame) -> DataFrame:
    """customer_id and the four raw features of customers with readable age and income."""
    metrics = customer_metrics(clean_members, clean_events).select("customer_id", "total_spend", "offers_completed")
    usable = clean_members.where(
        F.col("age").isNotNull() & F.col("income").isNotNull() & ~F.isnan("income")
    ).select("customer_id", F.col("age").cast("double").alias("age"), F.col("income").cast("double").alias("income"))
    return usable.join(metrics, "customer_id").select(
        "customer_id",
        "age",
        "income",
        F.col("total_spend").cast("double").alias("total_spend"),
        F.col("offers_completed").cast("double").alias("offers_completed"),
    )


def standardize(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Each named column as (x - mean) / population std; 0 where the deviation is 0."""
    stats = df.agg(
        *[F.avg(n).alias(f"m_{n}") for n in names], *[F.stddev_pop(n).alias(f"s_{n}") for n in names]
    ).first()
    out = []
    for n in names:
        mean, sd = stats[f"m_{n}"], stats[f"s_{n}"]
        if mean is None or not sd:
            out.append(F.lit(0.0).alias(n))
        else:
            out.append(((F.col(n) - F.lit(mean)) / F.lit(sd)).alias(n))
    return df.select(*[c for c in df.columns if c not in names], *out)


def _squared_distance(names: Sequence[str], center: Sequence[float]) -> Column:
    total = F.lit(0.0)
    for n, c in zip(names, center):
        total = total + (F.col(n) - F.lit(float(c))) * (F.col(n) - F.lit(float(c)))
    return total


def nearest(names: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest center; ties go to the lower index."""
    best = F.lit(0)
    best_d = _squared_distance(names, centers[0])
    for i, center in enumerate(centers[1:], start=1):
        d = _squared_distance(names, center)
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best.cast("int")


def _means(
    points: DataFrame, names: Sequence[str], centers: list[list[float]], previous: list[list[float]] | None
) -> tuple[list[list[float]], list[int], int]:
    """Means and sizes of the segments that `centers` assign; an empty segment keeps its center.

    Also how many points are farther from the center of the segment that `previous` assigns than
    from another one. The centers are data here, not part of an expression, so Spark doesn't
    compile each step anew.
    """
    columns = ["segment", "n", "misplaced", *names]

    def distances(x: np.ndarray, to: list[list[float]]) -> np.ndarray:
        total = np.zeros((len(x), len(to)))
        for i, at in enumerate(np.array(to).T):  # in the order of _squared_distance
            total = total + (x[:, i : i + 1] - at) ** 2
        return total

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(centers), 2 + len(names)))
        for batch in batches:
            x = batch.to_numpy(dtype=float)
            d = distances(x, centers)
            segment, smallest = d.argmin(axis=1), d.min(axis=1)
            own = d[np.arange(len(x)), distances(x, previous).argmin(axis=1) if previous else segment]
            misplaced = own > smallest * (1 + TIE) + 1e-18
            for i, column in enumerate([np.ones(len(x)), misplaced, *x.T]):
                found[:, i] += np.bincount(segment, weights=column, minlength=len(centers))
        yield pd.DataFrame(found, columns=columns[1:]).reset_index(names="segment")

    rows = points.select(*names).mapInPandas(totals, ", ".join(f"{c} double" for c in columns)).toPandas()
    found = rows.groupby("segment").sum().reindex(range(len(centers)), fill_value=0.0)
    sizes = [int(n) for n in found["n"]]
    sums = found[list(names)].to_numpy()
    means = [(total / n).tolist() if n else list(center) for total, n, center in zip(sums, sizes, centers)]
    return means, sizes, int(found["misplaced"].sum())


def _farthest_point(points: DataFrame, names: Sequence[str], centers: list[list[float]]) -> list[float] | None:
    """The point farthest from its nearest center; None when every point is a center."""
    distance = F.least(*[_squared_distance(names, c) for c in centers]) if len(centers) > 1 else _squared_distance(
        names, centers[0]
    )
    row = points.select(*names, distance.alias("_d")).orderBy(F.col("_d").desc(), *names).first()
    return [row[n] for n in names] if row and row["_d"] > 0 else None


def lloyd(points: DataFrame, names: Sequence[str], centers: list[list[float]]) -> list[list[float]]:
    """Lloyd steps from `centers` until every point is in the segment with the nearest mean.

    Each step lowers the sum of squared distances, so the steps end. A segment
    left empty is restarted at the point farthest from its nearest center; it
    stays empty only when there are fewer distinct points than segments.
    """
    previous = None
    while True:
        means, sizes, misplaced = _means(points, names, centers, previous)
        if previous is not None and misplaced == 0:
            return previous
        previous = centers
        if 0 in sizes:
            empty = sizes.index(0)
            used = [m for m, size in zip(means, sizes) if size]
            far = _farthest_point(points, names, used) if used else None
            if far is not None:
                means[empty] = far
                previous = None
        centers = means


def kmeans_segments(
    clean_members: DataFrame, clean_events: DataFrame, k: int = SEGMENTS, seed: int = SEED
) -> DataFrame:
    """One row per customer with readable age and income: customer_id, segment (0 to k-1)."""
    points = standardize(lake.checkpointed(segment_features(clean_members, clean_events)), FEATURES)
    names = list(FEATURES)
    values = points.select(*names).persist()
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(values)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vectors)
    centers = lloyd(values, names, [list(map(float, c)) for c in model.clusterCenters()])
    values.unpersist()
    return points.select("customer_id", nearest(names, centers).alias("segment"))
