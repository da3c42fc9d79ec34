"""The route network: airports as nodes, flown routes as edges.

The flight lines are reduced once to weighted directed edges (one row per
route, a partial aggregate before the shuffle), so the graph is bounded by the
number of routes however many flights there are.  Each graph algorithm then
iterates DataFrame joins over those edges: breadth-first search for hop
counts, minimum-label propagation for connected components and power
iteration for the random-walk rank.  Every iteration cuts the plan's lineage
with a reliable checkpoint, so a lost executor recomputes at most one step,
and only a count or a convergence figure returns to the driver per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.operators.joins import join_lookup, lookups_until_written
from aeroagg.plans.common import DATA_LINES_SQL, archive_fields
from aeroagg.session import ensure_checkpoint_dir


def route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted directed edges ``src, dst, weight`` (data lines per route); empty codes give no edge."""
    f = F.col("f")
    pairs = archive_fields(spark, data_dir, min_fields=None).select(
        T.field(f, T.POS_ORIGIN).alias("src"), T.field(f, T.POS_DEST).alias("dst"))
    kept = pairs.where((F.length("src") > 0) & (F.length("dst") > 0))
    return kept.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def _cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the checkpoint folder and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def busiest_origin(edges: DataFrame) -> str | None:
    """The origin with the most data lines (ties to the smallest code)."""
    row = (edges.groupBy("src").agg(F.sum("weight").alias("n"))
           .orderBy(F.col("n").desc(), F.col("src").asc()).select("src").first())
    return row[0] if row else None


def reachability_hops(edges: DataFrame, source: str) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable code (``code, hops``).

    Breadth-first search, one join per hop: the frontier (codes first reached
    in the last round) joins the edge list; codes already reached are removed
    with an anti join.  The loop ends when a round reaches no new code.
    """
    spark = edges.sparkSession
    links = _cut(edges.select("src", "dst").distinct())
    reached = _cut(spark.createDataFrame([(source, 0)], "code string, hops int"))
    frontier = reached
    hops = 0
    while True:
        hops += 1
        with lookups_until_written():
            step = join_lookup(links, frontier.select(F.col("code").alias("src")), "src")
            new = _cut(step.select(F.col("dst").alias("code")).distinct()
                       .join(reached.select("code"), "code", "left_anti")
                       .select("code", F.lit(hops).alias("hops")))
        if new.isEmpty():
            return reached
        reached = _cut(reached.unionByName(new))
        frontier = new


def airport_reachability_hops(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Fewest flown legs from ``source`` (default: the busiest origin) to every reachable airport."""
    edges = _cut(route_edges(spark, data_dir))
    if source is None:
        source = busiest_origin(edges)
        if source is None:
            return spark.createDataFrame([], "code string, hops int")
    return reachability_hops(edges, source)


AIRPORT_REACHABILITY_HOPS_SQL = DATA_LINES_SQL + """,
e AS (SELECT DISTINCT f[17] AS src, f[18] AS dst FROM dl WHERE f[17] <> '' AND f[18] <> ''),
src AS (SELECT src AS code FROM (SELECT f[17] AS src FROM dl WHERE f[17] <> '' AND f[18] <> '')
        GROUP BY 1 ORDER BY count(*) DESC, code LIMIT 1),
walk AS (
  WITH RECURSIVE w(code, hops) AS (
    SELECT code, 0 FROM src
    UNION
    SELECT e.dst, w.hops + 1 FROM w JOIN e ON e.src = w.code
    WHERE w.hops < (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e))
  )
  SELECT code, min(hops) AS hops FROM w GROUP BY code)
SELECT code, CAST(hops AS INTEGER) AS hops FROM walk"""


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Undirected connected components by minimum-label propagation: ``code, component``.

    Every code starts labelled with itself; each round a code takes the
    smallest label among itself and its neighbours.  Labels only decrease, so
    the loop stops at the first round that changes no label.  The round's
    aggregate carries each code's previous label beside the new one, so the
    change test reads the checkpointed round instead of joining two rounds.
    """
    links = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    both = _cut(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _cut(both.select(F.col("a").alias("code")).distinct().withColumn("component", F.col("code")))
    for _ in range(max_rounds):
        offers = both.join(labels.withColumnRenamed("code", "a"), "a").select(
            F.col("b").alias("code"), "component", F.lit(None).cast("string").alias("old"))
        own = labels.select("code", "component", F.col("component").alias("old"))
        best = _cut(offers.unionByName(own).groupBy("code").agg(
            F.min("component").alias("component"), F.min("old").alias("old")))
        if best.where(F.col("component") < F.col("old")).isEmpty():
            return best.select("code", "component")
        labels = best.select("code", "component")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected airport groups ignoring direction, each named by its smallest code, with their sizes."""
    comps = connected_components(_cut(route_edges(spark, data_dir)))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_lookup(comps, sizes, "component").select("code", "component", "size")


ROUTE_NETWORK_COMPONENTS_SQL = DATA_LINES_SQL + """,
e AS (SELECT DISTINCT f[17] AS a, f[18] AS b FROM dl WHERE f[17] <> '' AND f[18] <> ''),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
cc AS (
  WITH RECURSIVE walk(code, reach) AS (
    SELECT DISTINCT a, a FROM u
    UNION
    SELECT walk.code, u.b FROM walk JOIN u ON u.a = walk.reach
  )
  SELECT code, min(reach) AS component FROM walk GROUP BY code)
SELECT code, component, count(*) OVER (PARTITION BY component) AS size FROM cc"""


def importance_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                    max_rounds: int = 500) -> DataFrame:
    """Weighted random-walk rank of every node: ``code, score`` summing to 1.

    Power iteration of ``s(b) = (1-d)/N + d * (sum_a s(a) w(a,b)/W(a) + D/N)``
    where ``D`` is the score held by nodes without outgoing edges.  Stops when
    the summed absolute change of a round is below ``tol``.
    """
    spark = edges.sparkSession
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    probs = _cut(edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    nodes = _cut(edges.select(F.col("src").alias("code")).unionByName(edges.select(F.col("dst").alias("code")))
                 .distinct().join(out_weight.withColumnRenamed("src", "code"), "code", "left")
                 .select("code", F.col("out_w").isNull().alias("dangling")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "code string, score double")
    scores = _cut(nodes.select("code", "dangling", F.lit(1.0 / n).alias("score")))
    dangling_mass = scores.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        flow = probs.join(scores.select(F.col("code").alias("src"), "score"), "src") \
            .groupBy(F.col("dst").alias("code")).agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        new = scores.select("code", "dangling", F.col("score").alias("old")).join(flow, "code", "left") \
            .select("code", "dangling", "old",
                    (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"))
        new = _cut(new)
        delta, dangling_mass = new.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)),
        ).first()
        scores = new.drop("old")
        if delta < tol:
            return scores.select("code", "score")
    raise RuntimeError(f"scores did not settle within {max_rounds} rounds")


def airport_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk importance of each airport, links weighted by flight counts."""
    return importance_rank(_cut(route_edges(spark, data_dir)))
