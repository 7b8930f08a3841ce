"""Near-duplicate documents by MinHash signatures in an LSH forest.

Every tree of the forest orders the documents by another part of their signatures.  Similar
documents share long prefixes there, so each document's candidates are its neighbours: how deep a
prefix must be is set by the region around it, not by a fixed band.  Candidates are confirmed on
the full shingle sets, and groups are the connected components of the confirmed links.

Neighbours join most groups.  A crowded region that still holds several groups is compared as a whole, since its
documents may be joined by one that is nobody's neighbour: the original of many copies, for example.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import Groups, connected_components
from linkrank.llm.text import mix, shingle_hashes, texts, word_hashes
from linkrank.session import checkpoint_root, scratch_path, shuffle_partitions

TREES = 16
LEVELS = 8  # of 16 bits each: two 64-bit halves
MIN_DEPTH = 2  # levels that neighbours must share at least
CROWD = 1 << 20  # shingles that one task compares with each other, about; a document counts as _EACH more
_EACH = 512
_SKETCH = 128  # bits that estimate the similarity of a candidate pair

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 31, TREES * LEVELS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _rng.integers(0, 1 << 32, TREES * LEVELS, dtype=np.uint32)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of ``words``-word shingles; fewer words are one shingle."""
    return np.unique(shingle_hashes(word_hashes((text or b"").lower()), words))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``TREES * LEVELS`` hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 512):
        part = low[at:at + 512, None] * _FACTORS + _TERMS
        np.minimum(out, part.min(axis=0), out=out)
    return mix(out.astype(np.uint64))


def _store(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def features(docs: DataFrame, words: int) -> DataFrame:
    """Set size, a 128-bit identity of the set, the sketch and the forest paths of each document."""
    schema = ("doc_id long, n_shingles long, set_a long, set_b long, sketch_a long, sketch_b long, "
              "paths array<long>")
    names = [c.split()[0] for c in schema.split(", ")]
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, fixed, paths = [], [], []
            for text in texts(b.column(1)):
                s = shingle_set(text, words)
                sizes.append(len(s))
                if not len(s):
                    fixed.append(np.zeros(4, np.int64))
                    paths.append(None)
                    continue
                values = signature(s)
                one = (values >> np.uint64(63)).astype(bool)
                fixed.append(np.array([mix(s).sum(), mix(~s).sum(), bits[one[:64]].sum(), bits[one[64:_SKETCH]].sum()],
                                      np.uint64).view(np.int64))
                levels = (values >> np.uint64(32)).astype(np.uint16).astype(">u2")
                # Shifted by a bit pattern so that signed order is the order of the bytes.
                paths.append((levels.view(">u8").astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64))
            fixed = np.array(fixed, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(sizes, pa.int64()), *[pa.array(fixed[:, k]) for k in range(4)],
                 pa.array(paths, pa.list_(pa.int64()))], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


_ROW = ["tree", "high", "low", "id", "n", "sketch_a", "sketch_b"]
_PAIR = "a long, b long, " + ", ".join(f"{c} long" for c in _ROW)


def _shared_levels(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many levels the rows in the same column share from the top; 0 for different trees."""
    def equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        d = (a ^ b).view(np.uint64)
        return sum((d < np.uint64(1 << k)).astype(int) for k in (48, 32, 16)) + (d == 0)

    high = equal(x[1], y[1])
    return np.where(x[0] == y[0], high + np.where(high == 4, equal(x[2], y[2]), 0), 0)


def _pair_neighbours(similarity: float):
    """Pairs the rows of a sorted partition with their neighbours; see :func:`candidates`."""
    def output(pairs: list[np.ndarray], edges: list[np.ndarray]) -> pa.RecordBatch:
        found = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1), axis=1)
        left = np.concatenate([np.zeros((len(_ROW), 0), np.int64), *edges], axis=1)
        blank = [pa.nulls(left.shape[1], pa.int64())] * 2, [pa.nulls(found.shape[1], pa.int64())] * len(_ROW)
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.array(p), n]) for p, n in zip(found, blank[0], strict=True)]
            + [pa.concat_arrays([n, pa.array(e)]) for e, n in zip(left, blank[1], strict=True)], ["a", "b", *_ROW])

    def alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Pairs in the same column, without those whose sizes or sketches rule a link out.

        A link has at most a tenth of the bits different, with a standard deviation of 3.4.
        """
        bits = np.bitwise_count((x[5:7] ^ y[5:7]).view(np.uint64)).sum(axis=0)
        keep = (x[3] != y[3]) & (bits <= _SKETCH * (1 - similarity) / 2 + 20)
        keep &= np.minimum(x[4], y[4]) >= similarity * np.maximum(x[4], y[4]) - 1e-6
        return np.stack([np.minimum(x[3], y[3]), np.maximum(x[3], y[3])])[:, keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.stack([c.to_numpy() for c in batch.columns])
            edges = [x[:, :1]] if tail is None else []
            x = x if tail is None else np.concatenate([tail, x], axis=1)
            at = np.arange(x.shape[1])
            before = np.insert(_shared_levels(x[:, :-1], x[:, 1:]), 0, 0)
            near = np.flatnonzero(before >= MIN_DEPTH)
            pairs = [alike(x[:, near], x[:, near - 1])]
            depth = np.maximum(before, np.append(before[1:], 0))
            for d in range(MIN_DEPTH, LEVELS + 1):
                first = np.maximum.accumulate(np.where(before < d, at, 0))
                own = np.flatnonzero((depth == d) & (first < at - 1))
                pairs.append(alike(x[:, own], x[:, first[own]]))
            yield output(pairs, edges)
            tail = x[:, -1:]
        if tail is not None:
            yield output([], [tail])

    return run


def candidates(features: DataFrame, similarity: float) -> DataFrame:
    """Distinct candidate pairs ``(a, b)``, ``a < b``, of all trees.

    Each tree orders the documents by their paths.  A document is paired with the one before
    it and with the first of its region: those that share as many levels as its best neighbour.
    That is linear in the documents, however many are alike.  The order is range-partitioned
    down to the document id, so a large region is spread over tasks; the rows at the edges
    of the partitions are paired in a second, small pass.
    """
    trees = features.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "*")
    half = lambda k: F.col("paths")[F.col("tree") * 2 + k]
    rows = trees.select(F.col("tree").cast("long"), half(0).alias("high"), half(1).alias("low"),
                        F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch_a", "sketch_b")
    order, pair = ["tree", "high", "low", "id"], _pair_neighbours(similarity)
    n = shuffle_partitions(features.sparkSession)
    found = _store(rows.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(pair, _PAIR), "pairs")
    edges = found.where("tree is not null").select(*_ROW)  # two for each partition
    more = edges.coalesce(1).sortWithinPartitions(*order).mapInArrow(pair, _PAIR)
    return found.unionByName(more).where("a is not null").select("a", "b").distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough; texts from ``docs``."""
    hundredths = round(similarity * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = (None, None)
        for batch in batches:
            keep = []
            for a, one, other in zip(batch.column(0).to_pylist(), texts(batch.column(2)), texts(batch.column(3)),
                                     strict=True):
                if last[0] != a:
                    last = (a, shingle_set(one, words))
                x, y = last[1], shingle_set(other, words)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= hundredths * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return (pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a long, b long"))


def crowds(features: DataFrame) -> DataFrame:
    """``(tree, high, doc_id, total)``: the documents of each region, half the levels deep, that holds more than two.

    ``total`` is the work of comparing the region, as ``CROWD`` counts it.  Two documents with a similarity of 0.8 share a region of some tree in 9,998 of
    10,000 cases.
    """
    rows = features.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "paths", "doc_id", "n_shingles").select(
        "tree", F.col("paths")[F.col("tree") * 2].alias("high"), "doc_id", "n_shingles")
    regions = rows.groupBy("tree", "high").agg(F.count("*").alias("n"), F.sum(F.col("n_shingles") + _EACH).alias("total")).where("n > 2")
    return rows.join(regions, ["tree", "high"]).select("tree", "high", "doc_id", "total")


def joined_sets(sets: list[np.ndarray], groups: Groups, similarity: float) -> None:
    """Join the ``groups`` of all ``sets`` that are similar enough."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, word, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[word]
    both = np.zeros((len(sets), len(sets)), np.float32)  # exact up to 16 million
    for at in range(0, place.max(initial=-1) + 1, 4096):
        here = (place >= at) & (place < at + 4096)
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[here], place[here] - at] = 1
        both += held @ held.T
    both = both.astype(np.int64)
    groups.join(*np.nonzero(100 * both >= round(similarity * 100) * (sizes[:, None] + sizes[None] - both)))


def crowd_links(crowded: DataFrame, groups: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that join the ``groups`` ``(node, component)`` within each region of ``crowded``, as all similar pairs there would.

    A large region is dealt to parts, and each two parts meet in a task of their own.  A task returns at most one link for each group.
    """
    rows = (crowded.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("tree", "high", "doc_id", "total", F.coalesce("component", "doc_id").alias("component")))
    several = rows.groupBy("tree", "high").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    parts = F.ceil(2 * F.col("total") / CROWD).cast("int")
    split = (rows.join(several.select("tree", "high"), ["tree", "high"], "left_semi")
             .withColumn("parts", F.when(F.col("total") <= CROWD, 1).otherwise(parts)).withColumn("part", F.pmod(F.hash("doc_id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 or part <> other")
             .select("tree", "high", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "doc_id", "component"))

    def run(table: pa.Table) -> pa.Table:
        ids, component = table["doc_id"].to_numpy(), table["component"].to_numpy()
        found = Groups(len(ids))
        _, first, of = np.unique(component, return_index=True, return_inverse=True)
        found.join(np.arange(len(ids)), first[of])
        before = found.root
        joined_sets([shingle_set(t, words) for t in texts(table["text"])], found, similarity)
        moved = np.flatnonzero((before == np.arange(len(ids))) & (found.root != before))
        return pa.table({"a": ids[moved], "b": ids[found.root[moved]]})

    return split.join(docs, "doc_id").groupBy("tree", "high", "i", "j").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group ``docs`` ``(doc_id, text)`` whose ``words``-word shingle sets have a Jaccard
    similarity of at least ``similarity``.

    One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links lead to, its own included) and ``kept`` (it is that smallest one).  Words are
    what stands between ASCII white space, with A-Z lower-cased.

    Equal sets are joined first, so that only one document of each takes part in the search.
    Links are confirmed in two rounds: first two candidates of each document, which joins most
    groups, then all candidates that still lie in different groups, and crowded regions that hold several groups.

    Texts without words link with nothing.  Rows that repeat a ``doc_id`` should have one text;
    with different ones, the document counts for each.  A null ``doc_id`` takes no part in
    links: its ``component_id`` is null and it is kept.  Other columns are ignored.  No documents: no rows.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    rows = _store(features(docs, words), "features")
    identity = ["set_a", "set_b", "n_shingles"]
    some = rows.where("n_shingles > 0 and doc_id is not null")
    classes = _store(some.groupBy(*identity).agg(F.min("doc_id").alias("first"), F.count("*").alias("size")), "classes")
    firsts = some.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    firsts = firsts.dropDuplicates(["doc_id"])
    pairs = _store(candidates(firsts, similarity), "candidates")
    crowded = _store(crowds(firsts), "crowds")
    # Often too many for a broadcast, so the texts are shuffled once, by the same plan at every size.
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(crowded.select("doc_id")).distinct().hint("merge")
    suspects = _store(docs.join(asked, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "suspects")

    # For each document the smallest partner, which tends to be shared, and another one.
    tried = (pairs.groupBy("b").agg(F.min("a").alias("x"), F.max("a").alias("y"))
             .select(F.explode(F.array_distinct(F.array("x", "y"))).alias("a"), "b"))
    links = _store(confirmed(tried, suspects, words, similarity), "links")
    groups = connected_components(links)
    side = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"group_{c}"))
    apart = (pairs.join(tried, ["a", "b"], "left_anti").join(side("a"), "a", "left").join(side("b"), "b", "left")
             .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
    more = _store(confirmed(apart, suspects, words, similarity)
                  .unionByName(crowd_links(crowded, groups, suspects, words, similarity)), "links")
    groups = connected_components(links.unionByName(more))

    of_class = (classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
                .where("size > 1 or component is not null")
                .select(*identity, F.coalesce("component", "first").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (rows.select("doc_id", *identity).join(of_class, identity, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
