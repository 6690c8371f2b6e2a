"""K-means over column blocks: no task holds a whole vector or a whole centroid.

Vectors are cut into blocks of neighbouring dimensions.  In each round

1. every block is compared with the same block of the centroids, which gives an
   exact part of each squared distance;
2. the parts are added up by vector, and the least sum names its cluster;
3. every block averages its own part of the centroids from the vectors of each
   cluster.

Components are whole numbers, so sums don't depend on how rows are dealt out.
Equal vectors are one row with a count, so a vector with many copies makes no
task longer.  What is sent to all tasks is the centroids: clusters x dimensions
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.session import discard, materialize

BLOCK = 16               # dimensions in a block
ROUNDS = 3
LARGEST = 1 << 26        # larger components count as this, so that squared distances fit a long


def scaled_components(vector: Column, scale: int) -> Column:
    """array<long> of floor(scale * x), within LARGEST of zero."""
    limit = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.floor(
        F.greatest(-limit, F.least(limit, x.cast("double") * scale))).cast("long"))


def finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))), F.lit(False))


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of `x` to each of `centroids`, all whole numbers."""
    if max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 20:
        x, centroids = x.astype(float), centroids.astype(float)  # still exact, and much faster
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(axis=1)).astype(np.int64)


def _parts(blocks: DataFrame, centroids: DataFrame, clusters: int) -> DataFrame:
    """(id, d0, d1, ...): squared distance of each vector to each centroid, added up over the blocks."""
    rows = centroids.orderBy("block", "cluster").collect()
    slices = {block: np.array([row.means for row in own]) for block, own in groupby(rows, lambda row: row.block)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("block").to_numpy()
            for own in np.unique(block):
                there = pa.array(np.flatnonzero(block == own))
                x = batch.column("part").take(there).flatten().to_numpy().reshape(len(there), -1)
                parts = squared_distances(x, slices[own])
                starts = pa.array(np.arange(0, parts.size + 1, clusters, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(there), pa.ListArray.from_arrays(starts, pa.array(parts.ravel()))], ["id", "parts"])

    return (blocks.select("block", "id", "part").mapInArrow(compare, "id string, parts array<bigint>")
            .groupBy("id").agg(*[F.sum(F.col("parts")[k]).alias(f"d{k}") for k in range(clusters)]))


def _nearest(distances: DataFrame, clusters: int) -> DataFrame:
    """(id, cluster, distance): the nearest centroid, the lower number on ties."""
    all_of = F.array(*[f"d{k}" for k in range(clusters)])
    return distances.select("id", (F.array_position(all_of, F.array_min(all_of)) - 1).cast("int").alias("cluster"),
                            F.array_min(all_of).alias("distance"))


def _moved(blocks: DataFrame, nearest: DataFrame, centroids: DataFrame, block: int) -> DataFrame:
    """The centroids after each block has averaged its part; a centroid without vectors stays."""
    sums = blocks.join(nearest, "id").groupBy("block", "cluster").agg(
        F.sum("copies").alias("n"),
        *[F.sum(F.get("part", F.lit(k)) * F.col("copies")).alias(f"s{k}") for k in range(block)])
    means = F.filter(F.array(*[F.expr(f"(s{k} - pmod(s{k}, n)) div n") for k in range(block)]), lambda x: x.isNotNull())
    return (centroids.withColumnRenamed("means", "old").join(sums.select("block", "cluster", means.alias("means")),
                                                              ["block", "cluster"], "left")
            .select("block", "cluster", F.coalesce("means", "old").alias("means")))


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = ROUNDS, dimensions: int = 64,
                    scale: int = 64, key: str = "vec_id", vector: str = "embedding", block: int = BLOCK,
                    into: str = "clustering") -> DataFrame:
    """The columns of each usable vector's row and its cluster, as the struct `into`.

    Usable are vectors of `dimensions` finite components; all other rows go.  A
    component x counts as floor(scale * x).  The first centroids are the vectors
    of the rows with the least sha256 of `1:<key>` (a null key counts as ''; ties
    go by the vector), so fewer rows make fewer clusters.  After `rounds` rounds
    every vector is assigned once more.  The struct holds cluster, distance
    (squared), cluster_inertia and inertia (distances added up over the cluster
    and over all rows) and centroid.  No usable vector gives no rows.
    """
    usable = (embeddings.where((F.size(vector) == dimensions) & finite(F.col(vector)))
              .withColumn("__vector", scaled_components(F.col(vector), scale)))
    named = usable.withColumn("__id", F.md5(F.concat_ws(",", F.transform("__vector", lambda x: x.cast("string")))))
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    width = F.least(F.lit(block), F.size("v") - F.lit(block) * F.col("block"))
    cut = lambda rows: rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit((dimensions - 1) // block)))).withColumn(
        "part", F.slice("v", F.col("block") * block + 1, width))

    blocks = materialize(cut(named.groupBy(F.col("__id").alias("id")).agg(
        F.first("__vector").alias("v"), F.count("*").alias("copies"))).select("block", "id", "copies", "part")
        .repartition("block", F.substring("id", 1, 2)), "vector-blocks")
    seeds = [row.v for row in named.select(order.alias("hash"), F.col("__vector").alias("v"))
             .orderBy("hash", "v").limit(clusters).collect()]
    if not seeds:
        return named.select(*embeddings.columns, F.expr(
            "CAST(NULL AS struct<cluster: int, distance: bigint, cluster_inertia: bigint, inertia: bigint, centroid: array<bigint>>)")
            .alias(into))
    first = embeddings.sparkSession.createDataFrame(list(enumerate(seeds)), "cluster int, v array<bigint>")
    centroids = materialize(cut(first).select("block", "cluster", F.col("part").alias("means")), "centroids")
    for _ in range(rounds):
        nearest = _nearest(_parts(blocks, centroids, len(seeds)), len(seeds))
        last, centroids = centroids, materialize(_moved(blocks, nearest, centroids, block), "centroids")
        discard(last)

    nearest = materialize(_nearest(_parts(blocks, centroids, len(seeds)), len(seeds))
                          .join(blocks.where("block = 0").select("id", "copies"), "id"), "nearest-centroids")
    inertia = nearest.groupBy("cluster").agg(F.sum(F.col("distance") * F.col("copies")).alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    whole = centroids.groupBy("cluster").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("block", "means"))), lambda b: b["means"])).alias("centroid"))
    found = (nearest.join(F.broadcast(inertia.crossJoin(total).join(whole, "cluster")), "cluster")
             .select(F.col("id").alias("__id"), F.struct(
                 "cluster", "distance", "cluster_inertia", "inertia", "centroid").alias(into)))
    return named.join(found, "__id").select(*embeddings.columns, into)
