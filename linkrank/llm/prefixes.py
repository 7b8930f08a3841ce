"""Shared beginnings of conversations, as a trie that Spark builds in bursts.

Each conversation is a path of turn ids.  The heads of the trie deal the paths to containers, which hold their
rest unordered.  A container with too many paths bursts: its paths move to containers of their own, one for each next turn
id.  Every remaining container is sorted and swept once into the nodes it stands for.  The nodes above the containers are
sums over them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.joins import measured
from linkrank.session import checkpoint_root

CONTAINER = 4096  # distinct paths of a container
_BLOCK = 4096  # width of the id ranges that a path's members are listed in
_NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NAMES = [c.split()[0] for c in _NODE.split(", ")]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def distinct_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(path, words, n, first, ends)``: each distinct sequence of turns with its members.

    ``path`` holds a 128-bit id for each turn, ``words`` their word counts, ``ends`` the digest of the members' sorted ids.  The ids
    are listed by ranges, so a path that a third of all conversations share passes the last task as a few long strings.
    """
    ids = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(
            F.col("turn"), F.unhex(F.md5(F.concat(F.md5(F.coalesce("role", F.lit(""))), F.coalesce("text", F.lit(""))))).alias("id"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = ids.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    listed = (whole.groupBy(F.col("turns.id").alias("path"), F.floor(F.col("conv_id") / _BLOCK).alias("block"))
              .agg(F.first("turns.words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("first"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, blocks in groupby(_rows(batches), key=lambda r: r[0]):
            digest, total, first, words = None, 0, None, None
            for _, _, words, n, least, text in blocks:
                if digest:
                    digest.update(b",")
                else:
                    digest, first = hashlib.sha256(), least
                digest.update(text.encode())
                total += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([path], pa.list_(pa.binary())), pa.array([words], pa.list_(pa.int32())), pa.array([total]), pa.array([first]),
                 pa.array([digest.hexdigest()])], ["path", "words", "n", "first", "ends"])

    return (listed.repartition("path").sortWithinPartitions("path", "block").select("path", "block", "words", "n", "first", "ids")
            .mapInArrow(run, "path array<binary>, words array<int>, n long, first long, ends string"))


def containers(paths: DataFrame, size: int) -> DataFrame:
    """``paths`` with ``top``, the number of turns that lead to their container; 0 for paths that end above all containers.

    A burst skips the turns that all paths of the container share, so a long common beginning costs one step.
    """
    head = F.slice("path", 1, F.greatest("top", F.lit(1)))
    done, left = [paths.where(F.size("path") == 0).withColumn("top", F.lit(0))], paths.where(F.size("path") > 0).withColumn("top", F.lit(1))
    while True:
        left = left.withColumn("head", head)
        full = measured(left.groupBy("head").agg(F.count("*").alias("paths"), F.min("path").alias("low"), F.max("path").alias("high"))
                        .where(F.col("paths") > size)
                        .select("head", F.array_position(F.zip_with("low", "high", lambda a, b: F.coalesce(a == b, F.lit(False))), False)
                                .cast("int").alias("next")), "full-containers")
        if full.isEmpty():
            return reduce(DataFrame.unionByName, [*done, left.drop("head")])
        done.append(left.join(full, "head", "left_anti").drop("head"))
        burst = measured(left.join(full, "head").withColumn("top", F.col("next")).drop("head", "next"), "burst-containers")
        done.append(burst.where(F.size("path") < F.col("top")).withColumn("top", F.lit(0)))
        left = burst.where(F.size("path") >= F.col("top"))


def sweep(rows: Iterable[tuple], top: int) -> Iterator[tuple]:
    """The nodes of a container from its sorted ``rows`` ``(path, words, n, first, ends)``, the one at depth ``top`` first."""
    nodes: list[dict] = []
    spine: list[int] = []  # the nodes on the way to the last path, from the top
    last: list[bytes] = []
    for path, words, n, first, ends in rows:
        shared = next((k for k, (a, b) in enumerate(zip(last, path)) if a != b), min(len(last), len(path)))
        del spine[max(0, shared - top + 1):]
        for depth in range(top + len(spine), len(path) + 1):
            nodes.append({"depth": depth, "parent": spine[-1] if spine else None, "n": 0, "first": None, "children": 0, "leaves": 0,
                          "saved": 0, "words": words[depth - 1], "ends": _NO_ENDS})
            spine.append(len(nodes) - 1)
        nodes[spine[-1]] |= {"n": n, "first": first, "ends": ends}
        last = path
    for node in reversed(nodes):  # children follow their parents
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["n"] - 1) * node["words"]
        if node["parent"] is not None:
            parent = nodes[node["parent"]]
            parent["first"] = node["first"] if parent["first"] is None else min(parent["first"], node["first"])
            parent["children"] += 1
            for k in ("n", "leaves", "saved"):
                parent[k] += node[k]
    for node in nodes:
        parent = None if node["parent"] is None else nodes[node["parent"]]["first"]
        yield node["depth"], node["first"], parent, *[node[k] for k in ("n", "children", "leaves", "saved", "ends")]


def _swept(held: DataFrame) -> DataFrame:
    """The nodes of all containers; the top one of each also has ``above``, the path to its parent, and that path's word counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (top, _), rows in groupby(_rows(batches), key=lambda r: (r[0], r[1][:r[0]])):
            rows = list(rows)
            nodes = list(sweep([r[1:] for r in rows], top))
            above = [[x] + [None] * (len(nodes) - 1) for x in (rows[0][1][:top - 1], rows[0][2][:top - 1])]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c, pa.string() if name == "ends_sha256" else pa.int64()) for c, name in zip(zip(*nodes), _NAMES, strict=True)],
                 pa.array(above[0], pa.list_(pa.binary())), pa.array(above[1], pa.list_(pa.int32()))], [*_NAMES, "above", "words"])

    return (held.repartition("top", F.slice("path", 1, F.col("top"))).sortWithinPartitions("top", "path")
            .select("top", "path", "words", "n", "first", "ends").mapInArrow(run, f"{_NODE}, above array<binary>, words array<int>"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` ``(conv_id, turn, role, text)``.

    One row per node: ``depth`` (turns), ``conv_id`` (its smallest member), ``parent_conv_id`` (the smallest member of the node one turn
    shorter; null for the root, which has no turns), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes at or below
    it), ``saved_tokens`` (words that needn't be read again if each node at or below it is read once for all members) and
    ``ends_sha256`` (of the comma-joined ids of the members that end there).

    Turns are ordered by ``turn``, null first; those with equal numbers follow in an order fixed by their contents, and repeated
    rows count.  Null roles and texts are empty.  ``conversations`` ``(conv_id)`` may name some without turns, which end at the root.
    Rows with a null ``conv_id`` and other columns are ignored.  No conversations: no rows.  A task holds the word counts and 16-byte
    ids of a conversation's turns, and at most ``container`` distinct paths.
    """
    checkpoint_root(turns.sparkSession)
    paths = measured(distinct_paths(turns, conversations), "conversation-paths")
    placed = containers(paths, container)
    nodes = measured(_swept(placed.where("top > 0")), "prefix-nodes")

    # What hangs directly under each node above the containers, and what ends there.
    hanging = nodes.where("above is not null").select(
        F.col("above").alias("path"), "words", F.col("n_convs").alias("n"), F.col("conv_id").alias("first"), F.lit(1).alias("children"),
        F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"), F.lit(None).cast("string").alias("ends"))
    ending = placed.where("top = 0").select("path", "words", "n", "first", F.lit(0).alias("children"), F.lit(0).alias("leaves"),
                                            F.lit(0).alias("saved"), "ends")
    sums = [F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")] + [F.min("first").alias("first"), F.max("ends").alias("ends")]
    own = measured(hanging.unionByName(ending).groupBy("path").agg(F.first("words").alias("words"), *sums), "upper-nodes")
    upto = F.explode(F.sequence(F.lit(0), F.size("path"))).alias("depth")
    below = F.size("path") > F.col("depth")
    upper = measured(
        own.select("*", upto).select(
            F.slice("path", 1, F.col("depth")).alias("node"), "depth", F.when(F.col("depth") > 0, F.get("words", F.col("depth") - 1)).alias("last"),
            F.when(below, F.get("path", F.col("depth"))).alias("next"), "n", "leaves", "saved", "first",
            F.when(~below, F.col("children")).alias("children"), F.when(~below, F.col("ends")).alias("ends"))
        .groupBy("node", "depth").agg(*sums, F.first("last").alias("last"), F.count_distinct("next").alias("branches")), "upper-nodes")
    upper = upper.withColumn("own_saved", (F.col("n") - 1) * F.coalesce("last", F.lit(0)))
    more = (upper.select(F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("upto"), "node", "own_saved")
            .groupBy(F.slice("node", 1, F.col("upto")).alias("node")).agg(F.sum("own_saved").alias("more")))
    names = upper.select(F.col("node").alias("parent"), F.col("first").alias("parent_first"))
    parent = F.when(F.col("depth") > 0, F.slice("node", 1, F.greatest(F.col("depth") - 1, F.lit(0))))
    top = (upper.join(more, "node").withColumn("parent", parent).join(names, "parent", "left")
           .select(F.col("depth").cast("long"), F.col("first").alias("conv_id"), F.col("parent_first").alias("parent_conv_id"),
                   F.col("n").alias("n_convs"), (F.coalesce("children", F.lit(0)) + F.col("branches")).alias("n_children"),
                   F.greatest("leaves", F.lit(1)).alias("n_leaves"), (F.col("saved") + F.col("more")).alias("saved_tokens"),
                   F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256")))
    tops = (nodes.where("above is not null").join(names, F.col("above") == F.col("parent")).withColumn("parent_conv_id", F.col("parent_first")))
    return reduce(DataFrame.unionByName, [x.select(_NAMES) for x in (top, tops, nodes.where("above is null"))])
