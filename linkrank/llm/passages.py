"""Passages that repeat across documents, word for word or with changes, by collinear chaining."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text import plain, running_fingerprints, shingle_hashes, texts, word_hashes
from linkrank.operators.joins import measured
from linkrank.session import scratch_path

SEED = 6     # words
WINDOW = 12  # of so many consecutive seeds, at least one is kept: 17 shared words share a seed
FIRST = 2    # a seed is kept, whatever stands around it, if its word at this place has the smallest hash
AROUND = 16  # words before and after a seed that make its context: 50 shared words hold a kept seed with all of it
GAP = 30     # most words between two matches of a passage
GAP_COST = 0.1  # for each word skipped on either side
JUMP = 4     # most words changed, added or left out at once when a passage is extended
AGAIN = 4    # words that must agree after such a change


def seeds(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The kept seeds of a text, the first and last place of each, and the fingerprint of the first one's context (0 at an end of the text)."""
    words = word_hashes(plain(text or b""))
    h = shingle_hashes(words, SEED)
    if len(h) > WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view
        always = windows(words, SEED).argmin(axis=1) == FIRST
        # Where no such seed is near, the one with the smallest hash is kept.
        order = np.where(always, np.uint64(0), h)
        at = np.union1d(np.flatnonzero(always), windows(order, WINDOW).argmin(axis=1) + np.arange(len(h) - WINDOW + 1))
    else:
        at = np.arange(len(h))[np.argsort(h)[:1]] if len(h) else np.zeros(0, np.int64)
    kept, first = np.unique(h[at], return_index=True)
    last = len(at) - 1 - np.unique(h[at][::-1], return_index=True)[1]
    context, start = running_fingerprints(words, SEED + 2 * AROUND), at[first] - AROUND
    whole = (start >= 0) & (start < len(context))
    around = np.zeros(len(kept), np.uint64)
    around[whole] = context[start[whole]]
    return kept, at[first], at[last], around


def chains(here: np.ndarray, there: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Chains of matches in the same order in both texts; each match is (start here, start there, length).

    Matches on one diagonal first merge into runs.  The runs are then taken by their place here; a Fenwick tree
    over the places there holds the best chain that ends at or before a place.  A gap costs ``GAP_COST`` a
    word on either side, which splits into a part of the run before and one of the run after it.
    """
    order = np.lexsort((here, there - here))
    here, there = here[order], there[order]
    new = np.ones(len(here), bool)
    new[1:] = (np.diff(there - here) != 0) | (np.diff(here) > SEED + WINDOW)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(here)) - 1
    runs = sorted(zip(here[first].tolist(), there[first].tolist(), (here[last] - here[first] + SEED).tolist(), strict=True))

    ends = np.unique([t + n for _, t, n in runs]).tolist()
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    waiting = sorted(range(len(runs)), key=lambda i: runs[i][0] + runs[i][2])
    score, before, ready = [0.0] * len(runs), [-1] * len(runs), 0
    for i, (a, b, n) in enumerate(runs):
        while ready < len(waiting) and runs[waiting[ready]][0] + runs[waiting[ready]][2] <= a:
            j = waiting[ready]
            ready += 1
            a_end, b_end = runs[j][0] + runs[j][2], runs[j][1] + runs[j][2]
            entry, at = (score[j] + GAP_COST * (a_end + b_end), j), int(np.searchsorted(ends, b_end)) + 1
            while at <= len(ends):
                tree[at] = max(tree[at], entry)
                at += at & -at
        best, at = (-np.inf, -1), int(np.searchsorted(ends, b, "right"))
        while at:
            best = max(best, tree[at])
            at -= at & -at
        j = best[1]
        gain = best[0] - GAP_COST * (a + b)
        if j >= 0 and gain > 0 and max(a - runs[j][0] - runs[j][2], b - runs[j][1] - runs[j][2]) <= GAP:
            score[i], before[i] = n + gain, j
        else:
            score[i] = n
    used, out = set(), []
    for i in sorted(range(len(runs)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(runs[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _same(x: np.ndarray, y: np.ndarray) -> int:
    """How many words agree from the start."""
    n = min(len(x), len(y))
    step = 64
    for at in range(0, n, step):
        differ = np.flatnonzero(x[at:min(at + step, n)] != y[at:min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
    return n


def extend(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """Align two texts from their starts for as long as they stay alike: blocks of words that agree.

    After a difference, the nearest place is taken where ``AGAIN`` words agree again, at most ``JUMP`` words on.
    """
    i = j = 0
    blocks = []
    jumps = sorted(((p, q) for p in range(JUMP + 1) for q in range(JUMP + 1) if p or q), key=lambda s: (max(s), sum(s)))
    while True:
        n = _same(x[i:], y[j:])
        blocks.append((i, j, n))
        i, j = i + n, j + n
        for p, q in jumps:
            if len(x) >= i + p + AGAIN and len(y) >= j + q + AGAIN and np.array_equal(x[i + p:i + p + AGAIN], y[j + q:j + q + AGAIN]):
                i, j = i + p, j + q
                break
        else:
            return blocks


def align(x: np.ndarray, y: np.ndarray, a: int, b: int, likeness: float) -> tuple[int, int, int, int, int]:
    """The longest passage around or beside the match at ``a`` and ``b`` that is alike enough.

    Its ends in both texts, and the words that agree.
    """
    back = [(a - i - n, b - j - n, n) for i, j, n in reversed(extend(x[:a][::-1], y[:b][::-1]))]
    p, q, n = np.array(back + [(a + i, b + j, n) for i, j, n in extend(x[a:], y[b:])]).T
    total = np.concatenate([[0], np.cumsum(n)])
    best = (0, 0, 0, 0, 0)
    for k in range(len(n)):
        if p[-1] + n[-1] - p[k] <= best[1] - best[0]:
            break
        size = np.maximum(p[k:] + n[k:] - p[k], q[k:] + n[k:] - q[k])
        good = np.flatnonzero(total[k + 1:] - total[k] >= likeness * size)
        if len(good) and p[k + good[-1]] + n[k + good[-1]] - p[k] > best[1] - best[0]:
            e = k + good[-1]
            best = tuple(int(v) for v in (p[k], p[e] + n[e], q[k], q[e] + n[e], total[e + 1] - total[k]))
    return best


def further_places(x: np.ndarray, y: np.ndarray, found: list[tuple[int, int]], done: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Where else in ``x`` the passages ``found`` in ``y`` stand: starts of chains of all their seeds, outside of the words that are ``done``."""
    inside = np.zeros(len(y), bool)
    for r, s in found:
        inside[r:s - SEED + 1] = True
    at_y = np.flatnonzero(inside)
    kept, first = np.unique(shingle_hashes(y, SEED)[at_y], return_index=True)
    own = shingle_hashes(x, SEED)
    match = np.minimum(np.searchsorted(kept, own), len(kept) - 1)
    here = np.flatnonzero((kept[match] == own) & ~done[:len(own)])
    if len(here) < 2:
        return []
    return sorted(c[0][:2] for c in chains(here, at_y[first[match[here]]]) if c[-1][0] + c[-1][2] - c[0][0] + 2 * (SEED + JUMP) >= least)


def repeated_passages(docs: DataFrame, least: int = 50, likeness: float = 0.8) -> DataFrame:
    """Passages of at least ``least`` words that a document of ``docs`` ``(doc_id, text)`` shares with an earlier one.

    ``doc_id``, ``start``, ``end`` (words, end exclusive), ``source_id``, ``source_start``, ``source_end`` and ``same`` (words that
    agree, at least ``likeness`` of the longer side).  The earlier documents are those with the smallest ids that have the passage's seeds, and
    those that have them in the same context: so a passage is also found if older documents only hold parts of it, and one
    in thousands of documents gives a few rows for each, not one for each pair.  Where a passage stands several times in a document,
    each place has its row.

    Words are runs of letters and digits, lower-cased.  Null or repeated ids: null ids take no part; of rows that repeat an
    id, one is used.  Texts without words share nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null and text is not null")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [seeds(t) for t in texts(b.column(1))]
            sizes = [len(s[0]) for s in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.uint64), *[s[0] for s in found]]).view(np.int64)),
                 pa.array(np.repeat(b.column(0).to_numpy(), sizes)),
                 *[pa.array(np.concatenate([np.zeros(0, np.int64), *[s[k] for s in found]]).astype(np.int32)) for k in (1, 2)],
                 pa.array(np.concatenate([np.zeros(0, np.uint64), *[s[3] for s in found]]).view(np.int64))],
                ["seed", "doc_id", "at", "until", "context"])

    every = docs.mapInArrow(kept, "seed long, doc_id long, at int, until int, context long")
    def first(rows: DataFrame, key: str) -> DataFrame:
        """The first document with a key; a partial aggregate, so a key in every document costs a row for each task."""
        return rows.groupBy(key).agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"),
                                     F.min_by(F.struct("at", "until"), "doc_id").alias("source")).where("source_id < last").drop("last")

    # Few seeds are in more than one document, and only those go on.
    known = measured(every.join(first(every, "seed"), "seed"), "shared-seeds")
    own = known.where("context <> 0").select("context", "doc_id", "at", "until")
    repeats = F.least(F.col("until") - F.col("at"), F.col("source.until") - F.col("source.at"))
    columns = ["doc_id", "source_id", "at", "source"]
    matches = known.select(*columns, repeats.alias("repeats")).unionByName(
        own.join(first(own, "context"), "context").select(*columns, F.greatest(repeats, F.lit(SEED + 2 * AROUND)).alias("repeats")))
    shared = (matches.where("doc_id > source_id").groupBy("doc_id", "source_id")
              .agg(F.collect_list("at").alias("here"), F.collect_list("source.at").alias("there"), F.max("repeats").alias("repeats"))
              # One seed alone is chance, unless its context agrees too or both texts repeat it over a stretch.
              .where((F.size("here") > 1) | (F.col("repeats") >= least - 2 * (SEED + WINDOW))))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for doc, source, here, there, repeats in zip(*[c.to_pylist() for c in b.columns], strict=True):
                found = []
                for chain in chains(np.array(here), np.array(there)):
                    span = chain[-1][0] + chain[-1][2] - chain[0][0]
                    if max(span, repeats) + 2 * (SEED + WINDOW) >= least:  # its ends may reach so much further
                        found += [chain[0][0], chain[0][1]]
                if found:
                    out.append((doc, source, found))
            columns = list(zip(*out, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.list_(pa.int32())), strict=True)], ["doc_id", "source_id", "starts"])

    path = scratch_path(spark, "chains")
    shared.mapInArrow(chained, "doc_id long, source_id long, starts array<int>").write.parquet(path)
    pairs = spark.read.parquet(path)
    needed = pairs.select(F.explode(F.array("doc_id", "source_id")).alias("doc_id")).distinct().hint("merge")
    path = scratch_path(spark, "texts")
    docs.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]).write.parquet(path)
    stored = spark.read.parquet(path)
    names = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "same"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for doc, source, starts, text, other in zip(*[c.to_pylist() for c in b.columns[:3]], texts(b.column(3)), texts(b.column(4)), strict=True):
                x, y = word_hashes(plain(text)), word_hashes(plain(other))
                done, found = np.zeros(len(x), bool), []

                def look(places: list[tuple[int, int]]) -> None:
                    for a, c in places:
                        if not done[a]:
                            p, q, r, s, same = align(x, y, a, c, likeness)
                            done[p:q] = True
                            if min(q - p, s - r) >= least:
                                found.append((doc, p, q, source, r, s, same))

                look(sorted(zip(starts[::2], starts[1::2], strict=True)))
                if found:
                    look(further_places(x, y, [f[4:6] for f in found], done, least))
                out += found
            columns = list(zip(*out, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return (pairs.join(stored, "doc_id").join(stored.select(F.col("doc_id").alias("source_id"), F.col("text").alias("source")), "source_id")
            .select("doc_id", "source_id", "starts", "text", "source").mapInArrow(aligned, ", ".join(f"{n} long" for n in names)))
