"""Segments of customers who buy alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import strip_leading_zeros
from basketry.plans import common
from basketry.session import checkpoint, stored
from basketry.sources import till as till_src

SEGMENTS = 8
#: Share of the customers that may be nearer to another segment's centre when the search ends.
MAX_MISPLACED = 0.005
#: Squared distances that differ by less are equal but for rounding.
_ROUNDING = 1e-12


def customer_profiles(lines: DataFrame) -> DataFrame:
    """Rows customer_id, subclass, share, n_items: how a customer's distinct products spread over subclasses."""
    held = lines.select(
        strip_leading_zeros("customer_id").alias("customer_id"), strip_leading_zeros("product_id").alias("item"), "subclass"
    ).distinct()
    counts = held.groupBy("customer_id", "subclass").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("customer_id").agg(F.sum("n").alias("n_items"))
    return counts.join(totals, "customer_id").select("customer_id", "subclass", (F.col("n") / F.col("n_items")).alias("share"), "n_items")


def _squared_distances(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    """The squared distance of each customer's profile to each centre, from norms and products: only the places of its own subclasses count."""
    places, shares = batch.column("places"), batch.column("shares")
    starts = places.offsets.to_numpy()[:-1] - places.offsets[0].as_py()
    at, share = places.flatten().to_numpy(), shares.flatten().to_numpy()
    products = np.add.reduceat(centres.T[at] * share[:, None], starts)
    return np.maximum(np.add.reduceat(share**2, starts)[:, None] + (centres**2).sum(1) - 2 * products, 0)


def _totals(customers: DataFrame, centres: np.ndarray, before: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Where customers go to the nearest of ``centres``: the summed profiles and the number of customers of each, and how many customers move.

    A customer moves if the centre that it has by the places of ``before`` is farther than the nearest one.
    Each task adds up its own customers, so no customer is shuffled.
    """
    k, n_places = centres.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two columns follow the places: customers, and those that move.
        totals = np.zeros((k, n_places + 2))
        for batch in batches:
            if batch.num_rows:
                squared = _squared_distances(batch, centres)
                nearest, rows = squared.argmin(1), np.arange(batch.num_rows)
                places = batch.column("places")
                cell = np.repeat(nearest, np.diff(places.offsets.to_numpy())) * (n_places + 2) + places.flatten().to_numpy()
                totals += np.bincount(cell, batch.column("shares").flatten().to_numpy(), totals.size).reshape(totals.shape)
                totals[:, -2] += np.bincount(nearest, minlength=k)
                if before is not None:
                    own = _squared_distances(batch, before).argmin(1)
                    totals[:, -1] += np.bincount(nearest[squared[rows, own] > squared[rows, nearest] + _ROUNDING], minlength=k)
        segment, column = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(segment), pa.array(column), pa.array(totals[segment, column])], ["segment", "column", "total"])

    parts = customers.select("places", "shares").mapInArrow(add, "segment long, column long, total double")
    found = parts.groupBy("segment", "column").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros((k, n_places + 2))
    totals[found["segment"], found["column"]] = found["total"]
    return totals[:, :-2], totals[:, -2], int(totals[:, -1].sum())


def _placed(customers: DataFrame, before: np.ndarray, centres: np.ndarray) -> DataFrame:
    """Customers with the nearest centre of ``before`` as their segment: customer_id, segment, distance to its place in ``centres``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                segment = _squared_distances(batch, before).argmin(1)
                distance = np.sqrt(_squared_distances(batch, centres)[np.arange(batch.num_rows), segment])
                yield pa.RecordBatch.from_arrays([batch.column("customer_id"), pa.array(segment), pa.array(distance)], ["customer_id", "segment", "distance"])

    return customers.mapInArrow(place, "customer_id string, segment long, distance double")


def _farthest(customers: DataFrame, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` different profiles that are farthest from their nearest centre."""
    far = _placed(customers, centres, centres).join(customers, "customer_id").groupBy("places", "shares").agg(F.max("distance").alias("distance"))
    found = np.zeros((n, centres.shape[1]))
    for profile, r in zip(found, far.orderBy(F.desc("distance"), "places", "shares").limit(n).collect(), strict=True):
        profile[r.places] = r.shares
    return found


def segment_customers(profiles: DataFrame, k: int = SEGMENTS, seed: int = 1) -> DataFrame:
    """Customers in ``k`` segments by their profiles: customer_id, segment, distance to the segment's centre.

    With no more than ``k`` different profiles each is a segment of its own.  Otherwise k-means gives the first
    centres, and customers move to the nearest mean profile until at most MAX_MISPLACED of them would move.  A
    segment that is left empty starts anew at the profile that is farthest from all centres.

    Only the centres, one number for each segment and subclass, pass through the driver.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = profiles.sparkSession
    subclasses = checkpoint(profiles.select("subclass").distinct())
    numbers = checkpoint(spark.createDataFrame(subclasses.rdd.map(lambda r: r[0]).zipWithIndex(), "name string, place int"))
    n_places = numbers.count()
    numbered = profiles.join(F.broadcast(numbers), F.col("subclass").eqNullSafe(F.col("name")))
    profile = F.sort_array(F.collect_list(F.struct("place", "share"))).alias("profile")
    customers = stored(numbered.groupBy("customer_id").agg(profile).select(
        "customer_id", F.col("profile.place").alias("places"), F.col("profile.share").alias("shares")))
    different = customers.select("places", "shares").distinct().limit(k + 1).collect()
    if len(different) <= k:
        kinds = spark.createDataFrame([(i, *r) for i, r in enumerate(different)], "segment long, places array<int>, shares array<double>")
        return customers.join(F.broadcast(kinds), ["places", "shares"]).select("customer_id", "segment", F.lit(0.0).alias("distance"))

    vector = F.udf(lambda places, shares: Vectors.sparse(n_places, places, shares), VectorUDT())
    model = KMeans(k=k, seed=seed, maxIter=50).fit(customers.select(vector("places", "shares").alias("features")))
    before = np.array(model.clusterCenters())
    sums, sizes, _ = _totals(customers, before)
    n = sizes.sum()
    while True:
        used = sizes > 0
        if used.sum() < k:
            before = np.concatenate((before[used], _farthest(customers, before[used], k - int(used.sum()))))
            sums, sizes, _ = _totals(customers, before)
            continue
        centres = sums / sizes[:, None]
        sums, sizes, misplaced = _totals(customers, centres, before)
        if misplaced <= MAX_MISPLACED * n:
            return _placed(customers, before, centres)
        before = centres


def customer_segments(spark: SparkSession, sf_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Customers by the subclasses of the products they buy: customer_id, segment, distance, n_items.

    Repeated purchases count once.  All purchases without a customer id belong to one customer, ``''``.
    """
    lines = till_src.with_parsed_fields(common.till_lines(spark, sf_dir).select("line"), others={"subclass": till_src.SUBCLASS_FIELD})
    profiles = checkpoint(customer_profiles(lines.where(F.col("drop_reason").isNull())))
    items = profiles.groupBy("customer_id").agg(F.first("n_items").alias("n_items"))
    return segment_customers(profiles, k).join(items, "customer_id").select("customer_id", "segment", "distance", "n_items")
