"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from a few Lloyd rounds in whole numbers, so every run gives the same codes.  A part
whose entry stayed where it was still knows its exact distance: only entries that moved can be nearer,
and only those are compared.  All other parts look at the whole codebook again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import discard, scratch_path

_STATE = "id long, label string, whole array<int>, codes array<int>, distances array<long>"
_NAMES = [c.split()[0] for c in _STATE.split(", ")]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def nearest_entries(x: np.ndarray, codes: np.ndarray | None, distances: np.ndarray | None, book: np.ndarray,
                    moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(codes, distances)`` of the rows of ``x`` in ``book``; the given ones are those before ``moved`` entries moved.

    Distances are squared and exact; of equally near entries, the one with the lower index is taken.
    """
    def measured(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return np.stack([((x[rows] - book[e]) ** 2).sum(axis=1) for e in entries], axis=1)

    every = np.arange(len(book))
    if codes is None:
        found = measured(np.arange(len(x)), every)
        codes = found.argmin(axis=1)
        return codes, found[np.arange(len(x)), codes]
    codes, distances = codes.copy(), distances.copy()
    lost = moved[codes]
    for rows, entries in ((np.flatnonzero(lost), every), (np.flatnonzero(~lost), np.flatnonzero(moved))):
        if not len(rows) or not len(entries):
            continue
        found = measured(rows, entries)
        at = found.argmin(axis=1)
        code, distance = entries[at], found[np.arange(len(rows)), at]
        better = lost[rows] | (distance < distances[rows]) | ((distance == distances[rows]) & (code < codes[rows]))
        codes[rows[better]], distances[rows[better]] = code[better], distance[better]
    return codes, distances


def _assign(rows: DataFrame, books: list[np.ndarray], before: list[np.ndarray] | None) -> DataFrame:
    """``rows`` with codes and distances for ``books``; ``before``: the books that their present ones are for."""
    moved = [np.any(b != a, axis=1) for a, b in zip(before or books, books, strict=True)]
    cuts = np.cumsum([0, *[b.shape[1] for b in books]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = _matrix(batch.column(2), cuts[-1]).astype(np.int64)
            old = [_matrix(batch.column(k), len(books)) for k in (3, 4)] if before else None
            new = [nearest_entries(whole[:, cuts[p]:cuts[p + 1]], *[o[:, p] for o in old] if old else (None, None), book, moved[p])
                   for p, book in enumerate(books)]
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(books))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.stack([n[k] for n in new], axis=1).ravel().astype(kind)))
                     for k, kind in enumerate((np.int32, np.int64))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], _NAMES)

    return rows.mapInArrow(run, _STATE)


def _centres(rows: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the floor of the mean of its parts; entries without parts stay."""
    cuts = np.cumsum([0, *[b.shape[1] for b in books]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A last column counts the parts.
        sums = [np.zeros((b.shape[0], b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            whole, codes = _matrix(batch.column(0), cuts[-1]), _matrix(batch.column(1), len(books))
            for p, total in enumerate(sums):
                np.add.at(total, codes[:, p], np.pad(whole[:, cuts[p]:cuts[p + 1]], ((0, 0), (0, 1)), constant_values=1))
        flat = np.concatenate([s.ravel() for s in sums])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "total"])

    # One row for each number of the codebooks, from all tasks together.
    totals = rows.select("whole", "codes").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    flat = np.array([r.total for r in totals.orderBy("place").collect()], np.int64)
    out = []
    for book in books:
        size = book.shape[0] * (book.shape[1] + 1)
        part, flat = flat[:size].reshape(book.shape[0], -1), flat[size:]
        used = part[:, -1:] > 0
        out.append(np.where(used, part[:, :-1] // np.where(used, part[:, -1:], 1), book))
    return out


def encode(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
           scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` ``(vec_id, embedding, label)``, and the codebook of each part.

    ``vec_id``, ``label`` (as text), ``codes`` (an entry's number for each part), ``distances`` (squared, to those entries).
    A component ``x`` counts as ``floor(scale * x)``.  The parts are equal and consecutive (the first ones are longer by one
    if the length isn't a multiple).  The codebooks start from the ``entries`` smallest ``vec_id``, and the rounds end early
    once no entry moves.  Between rounds the vectors and their codes are a table in the shared folder; the one before it goes.

    Left out: vectors that are null or empty, hold a null or non-finite component, or one too large for exact distances
    in 64 bits (about 46,000 for 64 components), and those with another length than the smallest ``vec_id`` has.  Rows
    that repeat a ``vec_id`` count each; a null ``vec_id`` comes last.  Fewer rows than entries: a shorter codebook.
    Other columns are ignored.  No vectors: no rows and no codebooks.
    """
    spark = vectors.sparkSession
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"),
                           F.col("embedding").cast("array<double>").alias("x"))
            .where((F.size("x") > 0) & F.forall("x", finite)))
    order = F.col("id").asc_nulls_last(), F.col("x")
    smallest = rows.orderBy(*order).limit(1).collect()
    if not smallest:
        return spark.createDataFrame([], "vec_id long, label string, codes array<int>, distances array<long>"), []
    size = len(smallest[0].x)
    largest = math.sqrt(2.0**62 / size) / (2 * scale)
    rows = (rows.where((F.size("x") == size) & F.forall("x", lambda v: F.abs(v) < largest))
            .select("id", "label", F.transform("x", lambda v: F.floor(v * scale).cast("int")).alias("whole"), "x"))
    first = np.array([r.whole for r in rows.orderBy(*order).limit(entries).collect()], np.int64).reshape(-1, size)
    books = np.array_split(first, parts, axis=1)
    state = rows.select("id", "label", "whole", F.expr("cast(null as array<int>)").alias("codes"),
                        F.expr("cast(null as array<long>)").alias("distances"))
    before, path = None, None
    for left in range(rounds, -1, -1):
        target = scratch_path(spark, "vector-codes")
        _assign(state, books, before).write.parquet(target)
        if path:
            discard(spark, path)
        path, state = target, spark.read.parquet(target)
        before = books
        books = _centres(state, books) if left else books
        if all(np.array_equal(a, b) for a, b in zip(before, books, strict=True)):
            break
    return state.select(F.col("id").alias("vec_id"), "label", "codes", "distances"), books
