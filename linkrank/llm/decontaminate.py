"""Documents that hold benchmark items, also in another order, by greedy string tiling."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text import plain, running_fingerprints, texts, word_hashes

# What every task receives of the benchmark in one pass over the documents, about; a longer item goes alone.
ITEMS_AT_ONCE = 50_000
BYTES_AT_ONCE = 32 << 20


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches of at least ``least`` words, longest first: item start, text start, length.

    The longest match of words not yet taken is found by bisection over the window size, comparing
    running Karp-Rabin fingerprints; its words are then taken, and the search repeats.
    """
    taken = [np.zeros(len(item), bool), np.zeros(len(text), bool)]

    def windows(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        out = []
        for words, mark in zip((item, text), taken, strict=True):
            sums = np.concatenate([[0], np.cumsum(mark)])
            free = np.flatnonzero(sums[size:] == sums[:len(sums) - size]) if size < len(sums) else np.zeros(0, int)
            out += [free, running_fingerprints(words, size)[free]]
        return out

    found: list[tuple[int, int, int]] = []
    while True:
        before = len(found)
        low, high = least - 1, min(len(item), len(text))
        while low < high:
            size = (low + high + 1) // 2
            _, a, _, b = windows(size)
            low, high = (size, high) if len(np.intersect1d(a, b)) else (low, size - 1)
        if low < least:
            return found
        at_item, a, at_text, b = windows(low)
        for i, print_ in zip(at_item, a, strict=True):
            if taken[0][i:i + low].any():
                continue
            for j in at_text[b == print_]:
                if not taken[1][j:j + low].any() and np.array_equal(item[i:i + low], text[j:j + low]):
                    found.append((int(i), int(j), low))
                    taken[0][i:i + low] = taken[1][j:j + low] = True
                    break
        if len(found) == before:  # the fingerprints agreed by chance
            return found


def leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.5) -> DataFrame:
    """Pairs of a document of ``docs`` ``(doc_id, text)`` and an item of ``benchmark`` ``(item_id, text)`` it holds.

    ``doc_id``, ``item_id``, ``coverage`` (share of the item's words in tiles, at least ``coverage``) and ``tiles``
    (item start, document start and length, in words).  Words are runs of letters and digits, lower-cased.

    A document is compared with the items that share ``least`` consecutive words with it.  The benchmark is sent to
    the tasks in blocks of bounded size, so it may be of any size, and the documents are not shuffled but read once for each block.

    Items with fewer than ``least`` words are left out, as are null texts.  Rows that repeat an id are compared
    each.  Other columns are ignored.
    """
    items = benchmark.where("text is not null").selectExpr("cast(item_id as long) item_id", "text")
    size = items.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(1, -(-size["items"] // ITEMS_AT_ONCE), -(-size["bytes"] // BYTES_AT_ONCE))
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    parts = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect() if blocks > 1 else items.collect()
        parts.append(_leaks_of([(r["item_id"], r["text"]) for r in block], docs, least, coverage))
    return reduce(DataFrame.unionByName, parts)


def _leaks_of(block: list[tuple[int, str]], docs: DataFrame, least: int, coverage: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)
    schema = ("doc_id long, item_id long, coverage double, "
              "tiles array<struct<item_start:bigint,doc_start:bigint,length:bigint>>")
    tile = pa.struct([("item_start", pa.int64()), ("doc_start", pa.int64()), ("length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [(i, word_hashes(plain(t.encode()))) for i, t in shared.value]
        items = [x for x in items if len(x[1]) >= least]
        seeds = [running_fingerprints(w, least) for _, w in items]
        owner = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
        place = np.concatenate([np.zeros(0, int), *[np.arange(len(s)) for s in seeds]])
        seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(seeds, kind="stable")
        seeds, owner, place = seeds[order], owner[order], place[order]
        maybe = np.zeros(1 << 22, bool)
        maybe[seeds >> np.uint64(42)] = True
        for b in batches:
            out: list[tuple] = []
            for doc, text in zip(b.column(0).to_pylist(), texts(b.column(1)), strict=True):
                words = word_hashes(plain(text or b""))
                own = running_fingerprints(words, least)
                at = np.flatnonzero(maybe[own >> np.uint64(42)])
                first, last = np.searchsorted(seeds, own[at], "left"), np.searchsorted(seeds, own[at], "right")
                hit = last > first
                if not hit.any():
                    continue
                # Every occurrence of a seed in an item, for every place in the document.
                at, first, many = at[hit], first[hit], (last - first)[hit]
                which = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                at = np.repeat(at, many)
                for k in np.unique(owner[which]):
                    item_id, item = items[k]
                    mine = owner[which] == k
                    covered = np.zeros(len(item), bool)
                    covered[np.unique(place[which[mine]])[:, None] + np.arange(least)] = True
                    if covered.sum() < coverage * len(item):
                        continue
                    # Only words in shared seeds can be in a tile; the rest of the text is cut out.
                    near = np.unique(at[mine][:, None] + np.arange(least))
                    gaps = np.flatnonzero(np.diff(near) > 1) + 1
                    part = np.insert(words[near], gaps, np.uint64(0))
                    where = np.insert(near, gaps, -1)
                    found = tiles(item, part, least)
                    share = sum(n for _, _, n in found) / len(item)
                    if share >= coverage:
                        out.append((doc, item_id, share, [{"item_start": i, "doc_start": int(where[j]), "length": n} for i, j, n in found]))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.float64(), pa.list_(tile)), strict=True)], ["doc_id", "item_id", "coverage", "tiles"])

    return docs.mapInArrow(run, schema)
