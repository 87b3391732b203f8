"""Graph statistics over the word co-occurrence graph: PageRank and connected components.

Both are iterative DataFrame jobs driven from the driver: every round is one
distributed join and aggregate, the per-node state is cut from its lineage
by storing it (in ``spark.checkpoint.dir``) each round, and the edge table is
stored once and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.tokens import WORD, token_kind
from quire.session import stored


def word_edges(long_form: DataFrame, min_count: int = 1) -> DataFrame:
    """``(src, dst, w)``: word-word neighbour counts, self pairs dropped, ``w >= min_count``."""
    words = (token_kind("token") == WORD) & (token_kind("neighbor") == WORD)
    kept = long_form.filter(words & (F.col("token") != F.col("neighbor")) & (F.col("n") >= min_count))
    return kept.select(F.col("token").alias("src"), F.col("neighbor").alias("dst"), F.col("n").alias("w"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             max_rounds: int = 100, steps_per_round: int = 10) -> DataFrame:
    """Stationary random-walk scores ``(node, score)`` summing to one.

    From node ``a`` the walker follows edge ``a -> b`` with probability
    ``w(a, b) / sum_c w(a, c)``; a node without edges jumps to a uniformly
    random node; with probability ``1 - damping`` it teleports uniformly.

    Teleports and jumps from edge-less nodes both spread mass uniformly, so the
    scores are proportional to ``x = (I - damping * P^T)^-1 * 1``.  The
    iteration ``x <- 1 + damping * P^T x`` uses each iterate once, so
    ``steps_per_round`` steps run as one job and only each round's result is
    checkpointed; rounds stop when no value moves by more than ``tol``
    relative, and one final aggregate normalises the scores.

    Nodes start with what they would have if scores followed the weight of their
    edges.  In a graph whose edges run both ways that is close to the result, so
    a few rounds are enough however large it is.
    """
    links, base, x = _walk_tables(nodes, edges, damping)
    for _ in range(max_rounds):
        nxt = x
        for _ in range(steps_per_round):
            nxt = _walk_step(links, base, nxt)
        nxt = stored(nxt, "walk-scores")
        moved = (nxt.join(x.select("node", F.col("x").alias("_prev")), "node")
                 .agg(F.max(F.abs(F.col("x") - F.col("_prev")) / F.col("_prev"))).first()[0])
        x = nxt
        if moved is None or moved < tol:
            break
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("score"))


def _walk_tables(nodes: DataFrame, edges: DataFrame, damping: float):
    """Stored ``links (src, dst, p)``, ``base (node, _in)`` and start scores ``(node, x)``.

    The transition table is written once and then hash-partitioned by
    source with the same fixed partition count as the per-step aggregate: the
    steps of one job share that single exchange (exchange reuse), the scores
    arrive from the previous step already partitioned by node, and per step
    only the partially aggregated flow into each target node is shuffled.
    """
    parts = _step_partitions(edges)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    walks = stored(edges.join(out_weight, "src").select("src", "dst", "w", "_out"), "walk-links")
    links = walks.select("src", "dst", (F.lit(damping) * F.col("w") / F.col("_out")).alias("p")).repartition(parts, "src")
    nodes = stored(nodes.select("node"), "walk-nodes")
    base = nodes.select("node", F.lit(0.0).alias("_in"))
    weights = stored(walks.groupBy(F.col("src").alias("node")).agg(F.max("_out").alias("_out")), "walk-weights")
    size = weights.agg(F.count("*").alias("n"), F.sum("_out").alias("total")).first()
    # Each step passes on ``damping`` of all scores and adds 1 per node, so those of linked nodes sum to ``n / (1 - damping)``.
    start = F.col("_out") * (size.n / (1 - damping) / (size.total or 1))
    x = stored(nodes.join(weights, "node", "left").select("node", F.coalesce(start, F.lit(1.0)).alias("x")), "walk-scores")
    return links, base, x


def _step_partitions(df: DataFrame) -> int:
    """The partition count of the per-step aggregate's shuffle."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _walk_step(links: DataFrame, base: DataFrame, current: DataFrame) -> DataFrame:
    """One step ``x <- 1 + P^T x`` (damping folded into ``p``); every node keeps a row.

    Scores are hashed within each part, so that edges are neither sorted nor broadcast.
    """
    flow = links.join(current.select(F.col("node").alias("src"), "x").hint("shuffle_hash"), "src").select(
        F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("_in"))
    return flow.unionByName(base).groupBy("node").agg((F.lit(1.0) + F.sum("_in")).alias("x"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component, size)``: each node labelled with the smallest node of its component.

    A node without edges is its own component.
    """
    labels = component_labels(edges)
    labelled = nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge in ``edges (src, dst)``.

    Each round links the larger neighbours of a node to its smallest neighbour
    and then its smaller neighbours to the same, so a chain of ``n`` nodes needs
    a number of rounds that grows with the logarithm of ``n``.  Rounds go on
    until the edges no longer change; they then form one star per component.
    Every round is stored and read back, which cuts the lineage and gives the
    planner true sizes.
    """
    big, small = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    current = stored(edges.filter(F.col("src") != F.col("dst")).select(big, small).distinct(), "components")
    seen = _fingerprint(current)
    while True:
        current = stored(_small_star(_large_star(current)), "components")
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("_least"))
    linked = both.filter(F.col("dst") > F.col("src")).join(least, "src")
    return linked.select(F.col("dst").alias("src"), F.col("_least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("_least"))
    others = edges.join(least, "src").filter(F.col("dst") != F.col("_least"))
    moved = others.select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    return moved.unionByName(least.select("src", F.col("_least").alias("dst"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Edge count and an order-independent hash sum, to see whether a round changed anything."""
    digest = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())
