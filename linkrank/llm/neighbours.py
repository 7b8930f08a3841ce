"""Nearest vectors by inner product along shifted Hilbert curves.

Each curve orders the vectors by the Hilbert index of another projection onto a few of the data's main
directions, with the grid shifted, so that a border that parts two neighbours on one curve lies elsewhere
on the others.  A query looks at the stretches of each curve around its own place, but only at vectors that
it has not met on an earlier curve; what it finds is merged by exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root

BITS = 10             # of each projected dimension
TIE_BITS = 20         # that part vectors at the same place, so that stretches have equal sizes
SAMPLE = 4096         # vectors from which the main directions are found
TILE_BYTES = 1 << 24  # of candidates, and of queries, that one task compares at once


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer ``points`` (dimensions x points), each below ``2**bits``.

    From the top bit down, each cell is turned and mirrored into the curve's position there; the
    bits of all dimensions, interleaved and read as a Gray code, are then the place.
    """
    x = points.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(n):
            mirrored = (x[d] >> level) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[d] ^= swap
    place, gray = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(n):
            gray ^= (x[d] >> level) & 1
            place = place << 1 | gray
    return place


def usable(vector: Column) -> Column:
    """True for a vector with finite components only, not all of them zero."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    values = table.column(column)
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # first, so that no square overflows
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _directions(sample: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` main directions of ``sample`` and, for each, 257 levels with equally many vectors between them."""
    x = _unit(np.unique(sample, axis=0))
    main = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))[1].T[::-1]
    axes = main[np.arange(count) % len(main)]
    return axes, np.quantile(x @ axes.T, np.linspace(0, 1, 257), axis=0).T


def nearest(vectors: DataFrame, queries: Column, k: int = 20, curves: int = 3, window: float = 0.5,
            dimensions: int = 2) -> DataFrame:
    """The ``k`` nearest other vectors of each query among ``vectors`` ``(vec_id, embedding)``.

    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the inner product in double precision, largest first, ties to
    the smaller ``vec_id``.  ``queries`` is a condition on the rows that are queries.

    ``window`` is the share of each curve that a query looks at: three of equal stretches, its own in the middle.  So the
    recall does not change with the number of vectors: it depends on how much nearness in the projections tells of nearness
    in all dimensions.  Where it tells nothing, ``curves`` windows find ``1 - (1 - window) ** curves`` of the neighbours.

    Vectors that are null, zero, hold a null or non-finite component, or differ in length from most take
    no part.  Equal rows count once.  Rows that give a ``vec_id`` several vectors are candidates each, never for their own
    id, and as queries share one list.  Fewer candidates than ``k``: all that were found.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(queries, F.lit(False)).alias("query")).where("vec_id is not null")
    length, n_queries = rows.agg(F.mode(F.size("embedding")), F.count_if("query")).first()
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == length).withColumn("mix", F.xxhash64("embedding"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "mix").limit(SAMPLE).select("embedding").toArrow()
    axes, levels = _directions(_matrix(sample, "embedding"), curves * dimensions)
    shifts = np.random.default_rng(5).uniform(0, 0.25, curves * dimensions)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            along = _unit(_matrix(b, "embedding")) @ axes.T
            even = [np.interp(along[:, d], levels[d], np.linspace(0, 0.75, 257)) + shifts[d] for d in range(len(axes))]
            grid = (np.stack(even) * (1 << BITS)).astype(int).reshape(curves, dimensions, -1)
            tie = b.column("mix").to_numpy() & ((1 << TIE_BITS) - 1)
            keys = np.stack([hilbert_index(g, BITS) << TIE_BITS | tie for g in grid], axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                                             ["ids", "embedding", "mix", "places"])

    placed = lambda some: some.select("ids", "embedding", "mix").mapInArrow(
        places, "ids array<long>, embedding array<double>, mix long, places array<long>")
    # Equal vectors are compared as one.  No query needs more than the k + 1 smallest of their ids, its own among them.
    equal = Window.partitionBy("mix", "embedding").orderBy("vec_id")
    candidates = placed(rows.select("vec_id", "embedding", "mix").distinct().withColumn("nth", F.row_number().over(equal))
                        .where(F.col("nth") <= k + 1).groupBy("mix", "embedding").agg(F.collect_list("vec_id").alias("ids"))).checkpoint()
    asked = placed(rows.where("query").select(F.array("vec_id").alias("ids"), "embedding", "mix").distinct())
    # Where to cut each curve into stretches of equal size: a few numbers for each curve.
    stretches = max(3, round(3 / window))
    n_candidates, *cuts = candidates.agg(F.count("*"), *[
        F.percentile_approx(F.col("places")[c], [i / stretches for i in range(1, stretches)], 10_000) for c in range(curves)]).first()
    stretch = lambda c: F.size(F.filter(F.array(*[F.lit(v) for v in cuts[c]]), lambda v: v < F.col("places")[c]))
    at = F.array(*[stretch(c) for c in range(curves)]).alias("at")
    # Tiles of bounded size: a stretch's candidates are dealt over parts, and the queries, which may all lie in one, over shares.
    tile = max(1, TILE_BYTES // (8 * length))
    parts, shares = -(-n_candidates // (stretches * tile)), -(-n_queries // tile)
    dealt = lambda n: F.pmod(F.xxhash64("mix", "ids"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    there = (candidates.select("ids", "embedding", "mix", at).select("*", F.posexplode("at").alias("curve", "stretch"))
             .select("curve", "stretch", dealt(parts).alias("part"), every(shares).alias("share"), "ids", "embedding", "at"))
    here = (asked.select("ids", "embedding", "mix", at).select("*", F.posexplode("at").alias("curve", "own"))
            .select("*", F.explode(F.array(*[F.lit(s) for s in (-1, 0, 1)])).alias("step"))
            .select("curve", F.pmod(F.col("own") + F.col("step"), F.lit(stretches)).alias("stretch"),
                    every(parts).alias("part"), dealt(shares).alias("share"), "ids", "embedding", "at"))

    def compare(key: tuple, one: pa.Table, other: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if one.num_rows and other.num_rows:
            x, q, ids = _matrix(one, "embedding"), _matrix(other, "embedding"), one.column("ids").to_pylist()
            asking = _matrix(other, "ids")[:, 0].tolist()
            earlier = key[0].as_py()  # curves before this one
            x_at, q_at = _matrix(one, "at")[:, :earlier], _matrix(other, "at")[:, :earlier]
            longest = np.linalg.norm(x, axis=1).max()
            cell = q_at @ stretches ** np.arange(earlier)
            for c in np.unique(cell):
                mine = np.flatnonzero(cell == c)
                apart = (x_at - q_at[mine[0]]) % stretches
                new = np.flatnonzero(((apart > 1) & (apart < stretches - 1)).all(axis=1))
                y, few = x[new], min(k + 1, len(new))
                for some in np.array_split(mine, -(-len(mine) // 256)) if few else []:
                    for i, about in zip(some.tolist(), q[some] @ y.T, strict=True):
                        least = np.partition(about, -few)[-few] - 1e-12 * longest * np.linalg.norm(q[i])
                        near = np.flatnonzero(about >= least)
                        exact = (y[near] * q[i]).sum(axis=1) + 0.0  # the same sum wherever a vector lies, so that ties are ties
                        found = sorted((-s, v) for s, at in zip(exact.tolist(), new[near].tolist(), strict=True)
                                       for v in ids[at] if v != asking[i])
                        out += [(asking[i], v, -s) for s, v in found[:k]]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    tiles = ["curve", "stretch", "part", "share"]
    found = there.groupBy(*tiles).cogroup(here.groupBy(*tiles)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
