"""Iterative PageRank in two variants, as Spark joins and aggregations.

Both variants use the un-normalised update, for all nodes at once::

    rank[k+1](v) = (1 - d) + d * S(v)
    S(v)         = sum over link occurrences u -> v of rank[k](u) / out_degree(u)

*Open* (the MapReduce job): every page with a link list and every link target is a node; a
node without in-links gets ``1 - d``.  *Closed* (the Pig script): the node set is the input
rows; senders with a NULL rank send nothing, and ``S(v)`` (so the rank) is NULL when no
ranked sender links to ``v``.  Targets outside the node set are dropped but still count in
their sender's out-degree.

Plan shape, chosen so that the edges are laid out once and never shuffled by an iteration:

* Every url gets a number, and iterations move only numbers; the urls come back with the result.
* ``links`` ``(src, salt, dst)`` is hash-partitioned by ``(src, salt)`` and persisted.  A hub
  whose out-degree exceeds ``chunk`` has its links spread over several salt buckets, so one
  page holding a third of all links is still split over many tasks.
* ``nodes`` ``(node, url, out_degree, salts)`` is hash-partitioned by ``node`` and persisted.
  Both cached tables are sorted within partitions, so the sort-merge joins that read them
  sort only the small per-iteration side.
* Each iteration replicates each sender's share once per salt bucket, joins ``links`` (only the small share side moves),
  sums per target with a map-side partial sum (which also absorbs hot targets), and left-joins
  the sums back onto ``nodes`` (again co-partitioned).
* The new ranks are written as a reliable checkpoint, which cuts the lineage so a lost
  executor recomputes at most one iteration.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.joins import measured
from linkrank.session import checkpoint_root, shuffle_partitions

DAMPING = 0.85
ITERATIONS = 10
# Links per task-sized bucket of one sender; hubs above it are split into several buckets.
DEFAULT_CHUNK = 1_000_000
# Iterations between reliable checkpoints.  Materialising every iteration was measured
# faster than letting two or three iterations share one plan, and bounds recomputation.
CHECKPOINT_EVERY = 1


@dataclass
class RankGraph:
    """A graph prepared for iteration.

    ``nodes``: ``(node, url, out_degree, salts)``, the numbered nodes that receive a rank each iteration.
    ``links``: ``(src, salt, dst)``, one row per link occurrence between nodes, by their numbers.
    ``closed``: True for the closed variant's NULL semantics.
    """

    nodes: DataFrame
    links: DataFrame
    closed: bool
    damping: float = DAMPING
    _held: list = field(default_factory=list)

    def release(self) -> None:
        """Drop the cached tables; results already checkpointed stay readable."""
        for df in self._held:
            df.unpersist()
        self._held.clear()


def teleport(damping: float) -> float:
    """The constant term ``1 - d``, rounded to the decimal it is meant to be (0.15 for 0.85)
    rather than the binary remainder 0.15000000000000002."""
    return float(f"{1.0 - damping:.12g}")


def _salts(out_degree: Column, chunk: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(out_degree / F.lit(chunk))).cast("int")


def prepare_graph(edges: DataFrame, nodes: DataFrame, closed: bool, damping: float = DAMPING,
                  chunk: int = DEFAULT_CHUNK) -> RankGraph:
    """Lay out a graph for iteration.

    ``edges``: ``(src, dst)`` link occurrences, optionally with a ``spread`` column that varies
    between repeated occurrences of the same link (a line position, for example).
    ``nodes``: ``(url, out_degree)``, the node set that is ranked; ``out_degree`` counts every
    link occurrence of ``url`` as a sender, including links to targets outside the node set.
    An optional column ``jump`` weighs the random jumps to each node (1.0 without it).
    """
    spark = edges.sparkSession
    n = shuffle_partitions(spark)
    checkpoint_root(spark)

    # Stored, so that every later read sees the same numbers.
    known = measured(nodes.select("url", F.col("out_degree").cast("long").alias("out_degree"),
                                  *[c for c in nodes.columns if c == "jump"])
                     .withColumns({"salts": _salts(F.col("out_degree"), chunk),
                                   "node": F.monotonically_increasing_id()}), "ranked-nodes")
    nodes = (known.repartition(n, "node").sortWithinPartitions("node")
             .persist(StorageLevel.MEMORY_AND_DISK))

    spread = F.col("spread") if "spread" in edges.columns else F.xxhash64("dst")
    senders = known.select(F.col("url").alias("src"), F.col("node").alias("_from"), "salts")
    targets = known.select(F.col("url").alias("dst"), F.col("node").alias("_to"))
    links = (edges.select("src", "dst", spread.alias("_spread"))
             .join(senders, "src")
             .select("dst", "_from", F.pmod("_spread", "salts").cast("int").alias("salt"))
             .join(targets, "dst")
             .select(F.col("_from").alias("src"), "salt", F.col("_to").alias("dst"))
             .repartition(n, "src", "salt")
             .sortWithinPartitions("src", "salt")
             .persist(StorageLevel.MEMORY_AND_DISK))
    return RankGraph(nodes=nodes, links=links, closed=closed, damping=damping,
                     _held=[nodes, links])


def step(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """One iteration: ``(url, rank)`` in; ``(node, url, rank, out_degree, salts)`` for every node out.

    Ranks from an earlier iteration carry what their nodes need to send, which saves a join.
    Without ``url`` in the graph's nodes, the result has none either.
    """
    d = graph.damping
    if "salts" not in ranks.columns:
        key = "node" if "node" in ranks.columns else "url"
        ranks = ranks.select(key, "rank").join(graph.nodes, key)
    senders = ranks.where(F.col("out_degree") > 0)
    if graph.closed:
        senders = senders.where(F.col("rank").isNotNull())
    shares = senders.select(
        F.col("node").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        (F.col("rank") / F.col("out_degree")).alias("share"))
    inbound = (graph.links.join(shares, ["src", "salt"])
               .groupBy("dst").agg(F.sum("share").alias("inbound")))
    joined = graph.nodes.join(
        inbound, F.col("node") == F.col("dst"), "left")
    s = F.col("inbound") if graph.closed else F.coalesce(F.col("inbound"), F.lit(0.0))
    base = F.lit(teleport(d)) * F.col("jump") if "jump" in graph.nodes.columns else F.lit(teleport(d))
    kept = [c for c in graph.nodes.columns if c == "url"]
    return joined.select("node", (base + F.lit(d) * s).alias("rank"), "out_degree",
                         "salts", *kept)


def iterate(graph: RankGraph, ranks: DataFrame, iterations: int = ITERATIONS,
            on_iteration: Callable[[int, DataFrame], None] | None = None,
            start: int = 0, checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Run ``iterations`` steps from ``ranks``.

    A reliable checkpoint is written every ``checkpoint_every`` iterations and after the last
    one, so a lost executor recomputes at most that many iterations and the plan never grows
    longer.  ``on_iteration(k, ranks_k)`` is called with each result, numbered from
    ``start + 1``; with a callback every iteration is checkpointed, because the callback
    reads it.  The result has ``url``, or ``node`` if the graph's nodes have no ``url``.
    """
    every = 1 if on_iteration is not None else max(1, checkpoint_every)
    current = ranks
    last = start + iterations
    for k in range(start + 1, last + 1):
        current = step(graph, current)
        if on_iteration is None and k < last:
            current = current.drop("url")
        if (k - start) % every == 0 or k == last:
            current = current.checkpoint(eager=True)
        if on_iteration is not None:
            on_iteration(k, current)
    return current.drop("salts", *(["node"] if "url" in current.columns else []))


def iterate_until(graph: RankGraph, ranks: DataFrame, tolerance: float = 1e-6,
                  max_iterations: int = 200) -> tuple[DataFrame, int]:
    """Iterate until the largest absolute change over urls in both iterations is below
    ``tolerance``, or ``max_iterations`` is reached.  Returns the ranks and the count run.

    While the node that changed most at the last comparison still changes by ``tolerance``, the
    ranks can't have converged, so that all nodes are compared only when it has come to rest.
    """
    if "node" not in ranks.columns:
        ranks = ranks.join(graph.nodes.select("node", "url"), "url")
    numbers = replace(graph, nodes=graph.nodes.drop("url"))
    current, watched, before = ranks.select("node", "rank"), None, None
    done = 0
    for done in range(1, max_iterations + 1):
        previous, seen = current.select("node", F.col("rank").alias("previous")), Observation()
        current = (step(numbers, current)
                   .observe(seen, F.max(F.when(F.col("node") == F.lit(watched).cast("long"), F.col("rank"))).alias("rank"))
                   .checkpoint(eager=True))
        now = seen.get["rank"]
        if now is None or before is None or not abs(now - before) >= tolerance:
            change = F.abs(F.col("rank") - F.col("previous"))
            largest, watched, now = (current.join(previous, "node").select("node", "rank", change.alias("change"))
                                     .agg(F.max("change"), F.max_by("node", "change"), F.max_by("rank", "change")).first())
            if largest is not None and largest < tolerance:
                break
        before = now
    named = graph.nodes.select("node", "url").join(current.select("node", "rank", "out_degree"), "node")
    return named.select("url", "rank", "out_degree").checkpoint(eager=True), done


def open_nodes_from_edges(edges: DataFrame) -> DataFrame:
    """Every source and every target of an edge list, with its out-degree (0 for targets).

    One shuffle with a map-side partial sum, so hot targets and hubs cost one row per task.
    """
    both = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("url"), F.lit(1).alias("is_src")),
        F.struct(F.col("dst").alias("url"), F.lit(0).alias("is_src")))).alias("e"))
    return both.groupBy(F.col("e.url").alias("url")).agg(
        F.sum("e.is_src").cast("long").alias("out_degree"))


def source_nodes_from_edges(edges: DataFrame) -> DataFrame:
    """Only the sources of an edge list, with their out-degree."""
    return edges.groupBy(F.col("src").alias("url")).agg(
        F.count(F.lit(1)).alias("out_degree"))


def initial_ranks(nodes: DataFrame, value: float = 1.0) -> DataFrame:
    """Every node of ``nodes`` at the same starting rank."""
    return nodes.select(*[c for c in nodes.columns if c in ("node", "url")], F.lit(value).cast("double").alias("rank"))


def edges_from_state(state: DataFrame) -> DataFrame:
    """Link occurrences of state rows ``(url, links)``; the position keeps repeats apart."""
    return state.where(F.col("links").isNotNull()).select(
        F.col("url").alias("src"), F.posexplode("links").alias("_pos", "dst")) \
        .select("src", "dst", F.xxhash64("src", "_pos").alias("spread"))


def open_nodes_from_state(state: DataFrame) -> DataFrame:
    """Open-variant node set of state rows: rows with a link list (even an empty one) and
    every link target.  Rows without a link list only survive as targets."""
    own = state.where(F.col("links").isNotNull()).select(
        "url", F.size("links").cast("long").alias("out_degree"))
    targets = state.where(F.col("links").isNotNull()).select(
        F.explode("links").alias("url"), F.lit(0).cast("long").alias("out_degree"))
    return own.unionByName(targets).groupBy("url").agg(
        F.max("out_degree").alias("out_degree"))


def closed_nodes_from_state(state: DataFrame) -> DataFrame:
    """Closed-variant node set: the state rows, with out-degree counting every link."""
    return state.select("url", F.coalesce(F.size("links"), F.lit(0)).cast("long")
                        .alias("out_degree"))
