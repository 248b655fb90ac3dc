"""Graph analytics on an edge table: degrees, vertex completion and breadth-first search.

The search is a driver loop with one small action per level. Each level joins
the frontier to the edges (broadcast by AQE while the frontier is small),
removes visited vertices with an anti join, and checkpoints the result into the
shared checkpoint folder so the plan does not grow with the depth and a lost
executor only costs the current level.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.session import checkpoint_root


def adjacency_to_edges(adjacency: DataFrame, id_col: str = "id", neighbors_col: str = "neighbors") -> DataFrame:
    """One directed edge per non-null neighbour entry; duplicates and self-loops stay."""
    edges = adjacency.select(F.col(id_col).alias("src"), F.explode(neighbors_col).alias("dst"))
    return edges.where(F.col("dst").isNotNull())


def connection_counts(adjacency: DataFrame, id_col: str = "id", neighbors_col: str = "neighbors") -> DataFrame:
    """Neighbour entries summed over all lines of an id; a lone id counts 0."""
    return adjacency.groupBy(id_col).agg(F.sum(F.size(neighbors_col)).cast("long").alias("connections"))


def most_connected(counts: DataFrame, names: DataFrame) -> DataFrame:
    """The id with the most connections (ties to the larger id) and its name."""
    top = counts.orderBy(F.col("connections").desc(), F.col("id").desc()).limit(1)
    named = top.join(names, "id", "left")
    return named.select("id", "name", "connections")


def degrees(edges: DataFrame) -> DataFrame:
    """In-degree plus out-degree per vertex, parallel edges counted."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def build_vertices(names: DataFrame, edges: DataFrame, default: str = "Nobody") -> DataFrame:
    """Every named id and every edge endpoint, with its name or ``default``."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    ids = ends.unionByName(names.select("id")).where(F.col("id").isNotNull()).distinct()
    return ids.join(names, "id", "left").select("id", F.coalesce("name", F.lit(default)).alias("name"))


def _prepare_edges(edges: DataFrame) -> DataFrame:
    clean = edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Placed by source once, which serves the removal of repeats and every level.
    return clean.repartition(partitions, "src").distinct().persist(StorageLevel.MEMORY_AND_DISK)


def _start(spark: SparkSession, source: int) -> DataFrame:
    schema = T.StructType([T.StructField("id", T.LongType(), False)])
    return spark.createDataFrame([(int(source),)], schema)


def _next_level(frontier: DataFrame, edges: DataFrame, visited: DataFrame) -> DataFrame:
    reached = frontier.join(edges, frontier["id"] == edges["src"]).select(F.col("dst").alias("id")).distinct()
    return reached.join(visited, "id", "left_anti")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bfs_levels(edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """(id, distance) for every vertex reachable from ``source`` within ``max_depth`` levels.

    Each new level is checkpointed once; the visited set is the union of the
    checkpointed levels, so no level is recomputed and the plan stays flat.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    graph = _prepare_edges(edges)
    frontier = _start(spark, source)
    levels = [frontier.withColumn("distance", F.lit(0))]
    try:
        for level in range(1, max_depth + 1):
            visited = _union_all([lv.select("id") for lv in levels])
            nxt = _next_level(frontier, graph, visited).checkpoint(eager=True)
            if nxt.isEmpty():
                break
            levels.append(nxt.withColumn("distance", F.lit(level)))
            frontier = nxt
        return _union_all(levels)
    finally:
        graph.unpersist()


def degrees_of_separation(edges: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """One row: the first level holding ``target`` (null if none within ``max_depth``)
    and the number of distinct previous-level vertices with an edge to it."""
    spark = edges.sparkSession
    schema = "source bigint, target bigint, distance int, directions bigint"
    if source == target:
        return spark.createDataFrame([(source, target, 0, 0)], schema)
    checkpoint_root(spark)
    graph = _prepare_edges(edges)
    frontier = _start(spark, source)
    levels = [frontier]
    distance, directions = None, 0
    try:
        for level in range(1, max_depth + 1):
            parents = frontier.join(graph.where(F.col("dst") == target), frontier["id"] == graph["src"])
            hits = parents.select("src").distinct().count()
            if hits:
                distance, directions = level, hits
                break
            nxt = _next_level(frontier, graph, _union_all(levels)).checkpoint(eager=True)
            if nxt.isEmpty():
                break
            levels.append(nxt)
            frontier = nxt
    finally:
        graph.unpersist()
    return spark.createDataFrame([(source, target, distance, directions)], schema)


def hop_distances(edges: DataFrame, vertices: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """Every vertex with its hop distance from ``source`` (null when farther or unreachable)."""
    levels = bfs_levels(edges, source, max_depth)
    joined = vertices.join(levels, "id", "left")
    return joined.select("id", "name", F.col("distance").cast("int").alias("distance"))


DAMPING = 0.85


def _transitions(edges: DataFrame) -> DataFrame:
    """(src, dst, weight): the part of its rank that ``src`` passes to ``dst``; parallel edges count each."""
    parallel = edges.where("src is not null and dst is not null").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    leaving = parallel.groupBy("src").agg(F.sum("n").alias("total"))
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = parallel.join(leaving, "src").select("src", "dst", (DAMPING * F.col("n") / F.col("total")).alias("weight"))
    return weighted.repartition(partitions, "src").persist(StorageLevel.MEMORY_AND_DISK)


def _with_next_term(state: DataFrame, graph: DataFrame) -> DataFrame:
    """``state`` with ``next``, the sum of what arrives at each vertex. Only vertices are hashed or moved; edges stay where they are."""
    arrived = state.hint("shuffle_hash").join(graph, state["id"] == graph["src"]).groupBy("dst").agg(
        F.sum(F.col("term") * F.col("weight")).alias("next"))
    return state.join(arrived.hint("shuffle_hash"), state["id"] == arrived["dst"], "left").withColumn("next", F.coalesce("next", F.lit(0.0)))


def pagerank(edges: DataFrame, vertices: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """(id, name, rank): the solution of rank(v) = 0.15 + 0.85 · Σ rank(u) / out(u) over all edges u→v.

    Every rank is within ``tolerance`` of the exact one, relative to it. The exact rank is the sum of what
    arrives over paths of 0, 1, 2, ... edges; a round adds one term. If a term is between m and M times the
    term two rounds before at every vertex, so is each later one, since all weights are positive. So the
    missing terms add up to between m / (1 - m) and M / (1 - M) times the last two. Once these bounds are close
    enough everywhere, their mean is added and the search ends, after a few rounds in well-connected graphs. In
    any case the sum of a term over all vertices falls by 0.85 a round, until what is missing can't matter.
    """
    checkpoint_root(edges.sparkSession)
    graph = _transitions(edges)
    start, none = F.lit(1 - DAMPING), F.lit(0.0)
    state = vertices.select("id", start.alias("rank"), start.alias("term"), none.alias("before")).checkpoint()
    try:
        while True:
            terms = _with_next_term(state, graph)
            growth = F.coalesce(F.try_divide("next", "before"), F.when(F.col("next") > 0, float("inf")))
            state = terms.select("id", (F.col("rank") + F.col("next")).alias("rank"), F.col("next").alias("term"),
                                 F.col("term").alias("before"), growth.alias("growth")).checkpoint()
            last_two = F.col("term") + F.col("before")
            least, most, share, total = state.agg(F.min("growth"), F.max("growth"), F.max(last_two / F.col("rank")), F.sum("term")).first()
            if not total or total * DAMPING / (1 - DAMPING) ** 2 <= tolerance:
                missing = none
                break
            if most < 1:
                low, high = least / (1 - least), most / (1 - most)
                if (high - low) / 2 * share <= tolerance:
                    missing = last_two * (low + high) / 2
                    break
        return vertices.join(state, "id").select("id", "name", (F.col("rank") + missing).alias("rank"))
    finally:
        graph.unpersist()


def triangles(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, name, neighbors, triangles, clustering) of every vertex of the graph without directions, loops and repeats.

    clustering is the share of a vertex's pairs of neighbours that are neighbours themselves; null below two.
    Each link points from the end with fewer neighbours to the other. So even in a graph of n links
    with large hubs, none has more than √(2n) links to follow, and a triangle is found once.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    sizes = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbors")).checkpoint()
    size_a, size_b = (sizes.select(F.col("id").alias(end), F.struct("neighbors", "id").alias(f"size_{end}")) for end in "ab")
    up = F.col("size_a") < F.col("size_b")
    directed = links.join(size_a, "a").join(size_b, "b").select(
        F.when(up, F.col("a")).otherwise(F.col("b")).alias("low"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("high"),
        F.greatest("size_a", "size_b").alias("size")).checkpoint()
    first = directed.select("low", F.col("high").alias("middle"), F.col("size").alias("middle_size"))
    second = directed.select("low", "high", "size")
    paths = first.join(second, "low").where(F.col("middle_size") < F.col("size")).select("low", "middle", "high")
    closed = paths.join(directed.select(F.col("low").alias("middle"), "high"), ["middle", "high"])
    counts = closed.select(F.explode(F.array("low", "middle", "high")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    joined = vertices.join(sizes, "id", "left").join(counts, "id", "left").select(
        "id", "name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("neighbors", "triangles")])
    pairs = F.col("neighbors") * (F.col("neighbors") - 1) / 2
    return joined.withColumn("clustering", F.when(F.col("neighbors") > 1, F.col("triangles") / pairs))
