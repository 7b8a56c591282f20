"""The route network: airports as nodes, directed routes weighted by flights.

The graph algorithms are iterative DataFrame jobs.  Each iteration joins the
current per-airport values with the (aggregated, persisted) route list and
re-aggregates per airport, so every step is a distributed join plus a
partial aggregate; only scalars (convergence measures, the hub's code) reach
the driver.  The per-airport state is checkpointed after every iteration:
it is small, and the next iteration refers to it twice (values and
convergence), so without the cut the plan would double with each round.
After an executor loss, work restarts from the last checkpoint rather than
from the flight lines.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.joins import DEFAULT_BROADCAST_ROWS, keep_fresh

DAMPING = 0.85


def route_edges(flights: DataFrame) -> DataFrame:
    """(src, dst, weight): one row per directed route, weight = number of lines."""
    return (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
        .groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def airport_nodes(flights: DataFrame) -> DataFrame:
    """(node): every distinct non-NULL origin or dest code."""
    codes = flights.select(F.explode(F.array("origin", "dest")).alias("node"))
    return codes.where(F.col("node").isNotNull()).distinct()


def _cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage.

    The rows are kept while the checkpoint is written, so they are computed
    once rather than once for counting and again for writing.
    """
    # Each iteration's plan reads the previous checkpoint, so it never matches older kept rows.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float | None = None,
    max_iter: int = 500,
) -> DataFrame:
    """(airport, pagerank) by power iteration with flight-weighted transitions.

    PR(v) = (1-d)/N + d * (sum over a->v of PR(a) w(a,v) / W(a) + sum over
    dangling d of PR(d) / N).  Iteration stops when the L1 change of the
    whole vector falls below ``tol`` (default: small enough that every rank
    is within 1e-6 relative of the fixed point).  The rank vector is
    broadcast to the route list when its size allows; the route list itself
    never moves.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "airport string, pagerank double")
    if tol is None:
        # Error after stopping is at most tol * d / (1 - d); keep it far below (1 - d) / N.
        tol = 1e-6 * (1 - damping) / n * (1 - damping) / damping
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = keep_fresh(
        edges.join(out_w, on="src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    )
    state = (
        nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("has_out")), on="node", how="left")
        .select("node", F.lit(1.0 / n).alias("rank"), F.col("has_out").isNull().alias("dangling"))
    )
    state = _cut(state)
    broadcast_ranks = n <= DEFAULT_BROADCAST_ROWS
    dangling_mass = state.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        ranks = state.select(F.col("node").alias("src"), F.col("rank").alias("src_rank"))
        if broadcast_ranks:
            ranks = F.broadcast(ranks)
        contrib = (
            transitions.join(ranks, on="src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("src_rank") * F.col("p")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new_state = state.join(contrib, on="node", how="left").select(
            "node",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
            "dangling",
            F.col("rank").alias("_old"),
        )
        new_state = _cut(new_state)
        stats = new_state.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        state = new_state.drop("_old")
        dangling_mass = stats["dangling_mass"]
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"the ranks still change after {max_iter} rounds")
    transitions.unpersist()
    return state.select(F.col("node").alias("airport"), F.col("rank").alias("pagerank"))


def _propagate_min(state: DataFrame, links: DataFrame, value: str, bump: int, max_iter: int) -> DataFrame:
    """Repeat ``value(v) = min(value(v), min over u->v of value(u) + bump)`` until nothing changes.

    ``state`` is (node, value) with NULL for "not reached"; each round is one
    join with the link list and one aggregate per node.
    """
    state = _cut(state)
    for _ in range(max_iter):
        offered = (
            links.join(state.where(F.col(value).isNotNull()).select(F.col("node").alias("src"), value), on="src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min(F.col(value) + F.lit(bump) if bump else F.col(value)).alias("_offer"))
        )
        new = state.join(offered, on="node", how="left").select(
            "node",
            F.least(F.col(value), F.col("_offer")).alias(value),
            (F.col("_offer").isNotNull() & (F.col(value).isNull() | (F.col("_offer") < F.col(value)))).alias(
                "_changed"
            ),
        )
        new = _cut(new)
        changed = new.where("_changed").limit(1).count()
        state = new.drop("_changed")
        if changed == 0:
            return state
    raise RuntimeError(f"{value} still changes after {max_iter} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 100_000) -> DataFrame:
    """(airport, component): the smallest code of each undirected connected part.

    Min-label propagation over routes taken in both directions: each airport
    takes the smallest label among itself and its neighbours until no label
    changes; the number of rounds is the graph's diameter plus one.
    """
    undirected = _cut(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    labels = _propagate_min(nodes.select("node", F.col("node").alias("label")), undirected, "label", 0, max_iter)
    return labels.select(F.col("node").alias("airport"), F.col("label").alias("component"))


def busiest_origin(flights: DataFrame) -> str | None:
    """The non-NULL origin with the most lines; ties go to the smallest code."""
    row = (
        flights.where(F.col("origin").isNotNull())
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("origin").asc())
        .select("origin")
        .first()
    )
    return row["origin"] if row is not None else None


def hops_from(edges: DataFrame, source: str, nodes: DataFrame | None = None, max_iter: int = 100_000) -> DataFrame:
    """(airport, hops): least number of directed routes from ``source``; unreachable airports absent.

    Breadth-first search as min-propagation of hop counts: every round, an
    airport takes one more than the smallest count among the airports that
    fly to it.  The number of rounds is the largest hop count plus one.
    """
    links = _cut(edges.select("src", "dst").distinct())
    if nodes is None:
        nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
        nodes = nodes.unionByName(edges.sparkSession.createDataFrame([(source,)], "node string")).distinct()
    start = nodes.select("node", F.when(F.col("node") == F.lit(source), F.lit(0)).alias("hops"))
    hops = _propagate_min(start, links, "hops", 1, max_iter)
    return hops.where(F.col("hops").isNotNull()).select(F.col("node").alias("airport"), F.col("hops").cast("int"))
