"""Graph algorithms on edge lists: connected components and PageRank.

Connected components use min-label propagation with pointer jumping: every
round each node takes the smallest label among itself and its neighbours, then
the label of its label.  Labels only move inside a component, so at the fixed
point each component carries its smallest node id; jumping makes the number of
rounds grow with the logarithm of the component diameter instead of the
diameter.  Each round is a join and a partial aggregation, written to the shared
checkpoint folder and read back so plans stay short and lost executors only redo
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.session import IterationFolders, ensure_checkpoint_dir, materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).filter(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component)``: the smallest node id of each node's component.

    ``nodes`` has an ``id`` column; ``edges`` has ``src`` and ``dst``.
    Isolated nodes are their own component.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    adj = materialize(_both_ways(edges), "cc-edges")
    rounds = IterationFolders(nodes.sparkSession, "cc-labels")
    label = rounds.write(nodes.select("id").distinct().withColumn("label", F.col("id")))
    for _ in range(max_rounds):
        nbr = (adj.join(label.withColumnRenamed("id", "v"), "v")
               .groupBy("u").agg(F.min("label").alias("nbr")))
        stepped = (label.join(nbr.withColumnRenamed("u", "id"), "id", "left")
                   .select("id", F.least("label", F.coalesce("nbr", "label")).alias("label")))
        via = stepped.select(F.col("id").alias("label"), F.col("label").alias("jump"))
        jumped = rounds.write(stepped.join(via, "label", "left")
                              .select("id", F.least("label", F.coalesce("jump", "label")).alias("label")))
        changed = (jumped.join(label.withColumnRenamed("label", "old"), "id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        label = jumped
        if changed == 0:
            rounds.close()
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return label.withColumnRenamed("label", "component")


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Add ``component_size`` (members per component) via a partial aggregate and a join."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")


def coauthor_pagerank(incidence: DataFrame, repeated_pairs: DataFrame, damping: float = 0.85,
                      tol: float = 1e-10, max_iter: int = 500) -> DataFrame:
    """``(id, score)``: PageRank on the graph linking nodes listed together in one group.

    ``incidence`` holds distinct ``(group, id)`` rows (article, author);
    ``repeated_pairs`` holds ``(a, b, m)`` for every ordered pair of nodes that
    share ``m >= 2`` groups.  Each pair of co-listed nodes is one undirected
    edge however many groups it shares.

    The edges are never materialised: a node's incoming mass is the sum over
    its groups of the group's outgoing mass minus its own, which counts a
    neighbour once per shared group, so neighbours shared ``m >= 2`` times are
    corrected by ``(m - 1)`` times their mass; degrees are corrected the same way.

    With even teleport and nodes without neighbours spreading their score
    evenly, the fixed point is ``y / sum(y)`` where ``y = 1 + d P y`` and ``P``
    is the random-walk matrix (an isolated node has ``y = 1``).  All nodes of a group
    that are in no other one have the same score, which follows from those of the
    group's other nodes.  So only nodes of several groups take part in the steps.  For mass per
    neighbour, ``z = y / degree``, their equations are symmetric and positive, and are
    solved by conjugate gradients.  Every step is written to the shared checkpoint folder and read
    back; the steps end when another walk would change the normalised scores by less than ``tol`` in total.
    """
    spark = incidence.sparkSession
    ensure_checkpoint_dir(spark)
    counts = incidence.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    rows = materialize(incidence.join(counts, "id").select("group", "id", (F.col("_n") == 1).alias("once")), "pr-rows")
    # What the nodes of one group only pass on is their ``share`` of the mass that the others send into the group.
    groups = materialize(
        rows.groupBy("group").agg(F.count(F.lit(1)).alias("k"), F.count_if("once").alias("n_once"),
                                  F.collect_list(F.when(~F.col("once"), F.col("id"))).alias("members"))
        .withColumn("share", F.when((F.col("k") > 1) & (F.col("n_once") > 0), F.col("n_once") / (
            F.col("k") - 1 - damping * (F.col("n_once") - 1))).otherwise(0.0)), "pr-groups")
    shared = groups.filter(F.size("members") > 0).select("group", "k", "share", "members")
    surplus = repeated_pairs.groupBy(F.col("a").alias("id")).agg(
        F.sum(F.col("m") - 1).alias("_extra"),
        F.collect_list(F.struct(F.col("b").alias("id"), (F.col("m") - 1).cast("double").alias("extra"))).alias("again"))
    nodes = materialize(
        shared.select("group", "k", "share", F.explode("members").alias("id")).groupBy("id")
        .agg(F.sum(F.col("k") - 1).alias("_raw"), F.count(F.lit(1)).alias("n_groups"), F.sum("share").alias("share"),
             F.collect_list("group").alias("groups"))
        .join(surplus, "id", "left")
        .select("id", "n_groups", "share", "groups", "again",
                (F.col("_raw") - F.coalesce("_extra", F.lit(0))).cast("double").alias("deg")), "pr-nodes")

    def group_sums(cur: DataFrame, x: str) -> DataFrame:
        return cur.select(x, F.explode("groups").alias("group")).groupBy("group").agg(F.sum(x).alias("g"))

    def applied(cur: DataFrame, x: str) -> DataFrame:
        """``cur`` plus ``ax``: the left side of the equations for ``x``."""
        # Mass arriving through each shared group, minus the surplus of neighbours shared twice or more.
        arriving = (group_sums(cur, x).join(shared, "group")
                    .select(F.explode("members").alias("id"), (F.col("g") * (1 + damping * F.col("share"))).alias("v"))
                    .unionByName(cur.select(x, F.explode("again").alias("e"))
                                 .select("e.id", (-F.col("e.extra") * F.col(x)).alias("v"))))
        incoming = arriving.groupBy("id").agg(F.sum("v").alias("_in"))
        return (cur.join(incoming, "id")
                .withColumn("ax", F.col("deg") * F.col(x) - damping * (F.col("_in") - F.col("n_groups") * F.col(x)))
                .drop("_in"))

    fixed = ("id", "deg", "n_groups", "share", "groups", "again")
    scaled = F.col("r") / (F.col("deg") - damping * damping * F.col("share"))
    steps = IterationFolders(spark, "pr-step")
    # Start near the answer: y averages 1 / (1 - d) over every connected component.
    start = nodes.filter("deg > 0").withColumn("z", 1.0 / (1.0 - damping) / F.col("deg"))
    cur = steps.write(applied(start, "z").select(*fixed, "z", (1.0 + damping * F.col("share") - F.col("ax")).alias("r")))
    cur = steps.write(applied(cur.withColumn("u", scaled), "u")
                      .select(*fixed, "z", "r", "u", "ax", F.lit(0.0).alias("p"), F.lit(0.0).alias("ap")))
    n_linked = cur.count() + (groups.filter("k > 1").agg(F.sum("n_once")).first()[0] or 0)
    last, length = None, 0.0
    for _ in range(max_iter):
        ru, au, left = cur.agg(F.sum(F.col("r") * F.col("u")), F.sum(F.col("ax") * F.col("u")), F.sum(F.abs("r"))).first()
        if (left or 0.0) <= tol * n_linked / (1.0 - damping):
            break
        turn = ru / last if last else 0.0
        length = ru / (au - (turn * ru / length if last else 0.0))
        last = ru
        moved = (cur.withColumn("p", F.col("u") + turn * F.col("p")).withColumn("ap", F.col("ax") + turn * F.col("ap"))
                 .withColumn("z", F.col("z") + length * F.col("p")).withColumn("r", F.col("r") - length * F.col("ap"))
                 .withColumn("u", scaled).drop("ax"))
        cur = steps.write(applied(moved, "u"))
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
    steps.close()
    once = (rows.filter("once").join(groups.select("group", "k", "n_once", "share"), "group")
            .join(group_sums(cur, "z"), "group", "left")
            .select("id", F.when(F.col("k") > 1, (F.col("k") - 1) * F.col("share") / F.col("n_once") * (
                1 + damping * F.coalesce("g", F.lit(0.0)))).otherwise(1.0).alias("y")))
    found = materialize(once.unionByName(cur.select("id", (F.col("deg") * F.col("z")).alias("y")))
                        .unionByName(nodes.filter("deg = 0").select("id", F.lit(1.0).alias("y"))), "pr-scores")
    total = found.agg(F.sum("y")).scalar()
    return found.select("id", (F.col("y") / total).alias("score"))
