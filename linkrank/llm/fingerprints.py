"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Two fingerprints that differ in at most three bits differ in at most one bit in one of their halves.  So each half
has a tree of its own, whose nodes part the fingerprints by their Hamming distance from a vantage point there.  By
the triangle inequality, a fingerprint's partners can lie beyond a node's border only if its own distance is near that
border: only then does it also ask on the other side.  The top of each tree is laid out on a sample and deals all fingerprints
to shards; each shard goes on with a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import Groups, connected_components
from linkrank.llm.text import texts
from linkrank.operators.joins import measured
from linkrank.session import checkpoint_root

BITS = 3  # differing bits up to which fingerprints are linked
SAMPLE = 1 << 16  # fingerprints that the tops of the trees are laid out on
SHARD = 1 << 14  # fingerprints of a shard, about
_LEAF = 512
_WHOLE = (1 << 64) - 1
_HALVES = (_WHOLE >> 32, _WHOLE ^ (_WHOLE >> 32))
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """The SimHash of the ``size``-word shingles of ``text``, repeats included: a bit is set if it is in over half their hashes."""
    words = (text or b"").lower().split()
    size = min(size, len(words))
    if not size:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashes = (xxhash.xxh64_intdigest(line[a:b], 42)
              for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True))
    count, total = np.zeros(64, np.int64), 0
    while len(part := np.array(list(islice(hashes, _CHUNK)), "<u8")):
        count += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * count > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``(doc_id, print)``: the fingerprint of each document, as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t, size) for t in texts(b.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found)], ["doc_id", "print"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, print long")


@dataclass
class Node:
    """Fingerprints whose bits in ``mask`` differ from ``vantage`` in at most ``radius`` places lie inside, others outside."""

    mask: int
    reach: int  # differing bits in ``mask`` that partners can have
    vantage: int
    radius: int
    inside: Node | int = 0
    outside: Node | int = 0

    def distance(self, values: np.ndarray) -> np.ndarray:
        return np.bitwise_count((values ^ np.uint64(self.vantage)) & np.uint64(self.mask)).astype(np.int64)


def split(values: np.ndarray, mask: int, reach: int) -> Node | None:
    """A node that parts ``values`` into sides of some size, with few of them near its border; None if it can't.

    Where nearly all values are equal in ``mask``, all 64 bits tell them apart.
    """
    some = values[::max(1, len(values) // 1024)]
    best = None
    for vantage in some[::max(1, len(some) // 16)]:
        node = Node(mask, reach, int(vantage), 0)
        upto = np.bincount(node.distance(some), minlength=66).cumsum() / len(some)
        near = upto[np.minimum(np.arange(65) + reach, 65)] - np.concatenate([np.zeros(reach), upto])[:65]
        cost = np.where(np.minimum(upto[:65], 1 - upto[:65]) >= 0.1, near + np.abs(upto[:65] - 0.5), np.inf)
        node.radius = int(cost.argmin())
        if cost[node.radius] < (best[0] if best else np.inf):
            best = cost[node.radius], node
    if best:
        return best[1]
    return split(values, _WHOLE, BITS) if mask != _WHOLE else None


def grow(sample: np.ndarray, mask: int, reach: int, size: float, shards: list[np.ndarray]) -> Node | int:
    """A tree whose leaves hold at most ``size`` of ``sample`` where they can be parted; leaves are numbers in ``shards``."""
    node = split(sample, mask, reach) if len(sample) > size else None
    if node is None:
        shards.append(sample)
        return len(shards) - 1
    near = node.distance(sample) <= node.radius
    node.inside = grow(sample[near], node.mask, node.reach, size, shards)
    node.outside = grow(sample[~near], node.mask, node.reach, size, shards)
    return node


def visits(node: Node | int, values: np.ndarray, at: np.ndarray, own: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(shard, at, own)``: places in ``values`` that belong to a shard (``own``) or ask there.

    A pair across a border is found by the one inside, so values ask only outside of where they belong.
    """
    if isinstance(node, int):
        yield node, at, own
    elif len(at):
        d = node.distance(values[at])
        inner, outer = d <= node.radius, d > node.radius
        keep = inner | ~own & (d <= node.radius + node.reach)
        yield from visits(node.inside, values, at[keep], (own & inner)[keep])
        keep = outer | (d > node.radius - node.reach)
        yield from visits(node.outside, values, at[keep], (own & outer)[keep])


def _search(values: np.ndarray, own: np.ndarray, asking: np.ndarray, mask: int, reach: int, groups: Groups) -> None:
    """Join all of ``own`` with those of ``own`` and ``asking`` (places in ``values``) that differ in few bits."""
    node = split(values[own], mask, reach) if len(own) > _LEAF else None
    if node:
        for near, at, mine in ((side, *rest) for side, *rest in visits(
                Node(node.mask, node.reach, node.vantage, node.radius, 0, 1), values, np.concatenate([own, asking]),
                np.arange(len(own) + len(asking)) < len(own))):
            _search(values, at[mine], at[~mine], node.mask, node.reach, groups)
        return
    other = np.concatenate([own, asking])
    for i in range(0, len(own), _LEAF):
        for j in range(i, len(other), 1 << 13):
            mine, theirs = own[i:i + _LEAF], other[j:j + (1 << 13)]
            a, b = np.nonzero(np.bitwise_count(values[mine][:, None] ^ values[theirs][None]) <= BITS)
            groups.join(mine[a], theirs[b])


def links(prints: DataFrame) -> DataFrame:
    """``(a, b)``: links between distinct ``prints`` ``(print)`` that differ in at most three bits.

    They join the same groups as all pairs would, but a shard returns at most one for each of its rows.
    """
    share = min(1.0, SAMPLE / max(1, prints.count()))
    sample = prints.where(F.pmod(F.hash("print"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * SAMPLE)
    sample = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    size, shards = max(16, SHARD * share), []
    trees = [(grow(sample, mask, 1, size, shards), len(shards)) for mask in _HALVES]
    of_first_half = trees[0][1]

    def dealt(values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for tree, _ in trees:
            yield from visits(tree, values, np.arange(len(values)), np.ones(len(values), bool))

    # A shard where many ask is searched in parts, each with all that belongs to the shard.
    parts = np.ones(len(shards), np.int64)
    for shard, _, own in dealt(sample):
        parts[shard] += (~own).sum() // (4 * size)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for shard, at, own in dealt(values.view(np.uint64)):
                for part in range(parts[shard]):
                    mine = own | (values[at] % parts[shard] == part)
                    n = mine.sum()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, shard)), pa.array(np.full(n, part)), pa.array(own[mine]), pa.array(values[at[mine]])],
                        ["shard", "part", "own", "print"])

    def search(rows: pa.Table) -> pa.Table:
        own, values = rows["own"].to_numpy(), rows["print"].to_numpy()
        groups = Groups(len(own))
        mask = _HALVES[int(rows["shard"][0].as_py() >= of_first_half)]
        _search(values.view(np.uint64), np.flatnonzero(own), np.flatnonzero(~own), mask, 1, groups)
        moved = np.flatnonzero(groups.root != np.arange(len(own)))
        return pa.table({"a": values[moved], "b": values[groups.root[moved]]})

    return (prints.mapInArrow(deal, "shard long, part long, own boolean, print long")
            .groupBy("shard", "part").applyInArrow(search, "a long, b long"))


def near_fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """Group ``docs`` ``(doc_id, text)`` whose fingerprints differ in at most three bits.

    One row per row of ``docs``: ``doc_id``, ``print`` (signed) and ``component_id``, the smallest doc_id that links lead to, its
    own included.  Words are what stands between ASCII white space, with A-Z lower-cased; a text with fewer than
    ``size`` words is one shingle.

    Null texts and texts without words have fingerprint 0, which links like any other.  Equal fingerprints are searched once.
    Rows that repeat a ``doc_id`` with different texts count each for themselves.  A null ``doc_id`` takes no part in links and
    has a null ``component_id``.  Other columns are ignored.  No documents: no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = measured(fingerprints(docs, size), "fingerprints")
    classes = measured(rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")),
                       "fingerprint-classes")
    groups = connected_components(links(classes.select("print"))).withColumnRenamed("node", "print")
    smallest = classes.join(groups, "print").groupBy("component").agg(F.min("first").alias("smallest"))
    # Most fingerprints stand alone in one document, which is then its own group.
    shared = (classes.join(groups, "print", "left").join(smallest, "component", "left").where("size > 1 or smallest is not null")
              .select("print", F.coalesce("smallest", "first").alias("smallest")))
    return rows.join(shared, "print", "left").select(
        "doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id"))
