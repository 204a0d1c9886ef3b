"""Graph-table operators over many small graphs held as ``nodes`` and ``edges`` rows.

``nodes(graph_id, node_id, ...)`` and ``edges(graph_id, src, dst, ...)`` (one row per
undirected bond). Every operator is a join or an aggregate keyed by graph, so graphs are
processed in parallel and no graph is gathered beyond its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.operators.rows import shuffled


def both_directions(edges: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each undirected edge as two directed rows."""
    cols = cols or []
    fwd = edges.select("graph_id", "src", "dst", *cols)
    back = edges.select("graph_id", F.col("dst").alias("src"), F.col("src").alias("dst"), *cols)
    return fwd.unionByName(back)


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges touching each node (either end); 0 for isolated nodes."""
    ends = edges.select("graph_id", F.col("src").alias("node_id")).unionByName(
        edges.select("graph_id", F.col("dst").alias("node_id")))
    d = ends.groupBy("graph_id", "node_id").agg(F.count(F.lit(1)).alias("degree"))
    return (nodes.select("graph_id", "node_id").join(shuffled(d), ["graph_id", "node_id"], "left")
            .select("graph_id", "node_id", F.coalesce("degree", F.lit(0)).cast("int").alias("degree")))


def neighbour_mean(nodes: DataFrame, edges: DataFrame, value: str, out: str) -> DataFrame:
    """Mean of ``value`` over each node's neighbours (0 for isolated nodes); one hop."""
    directed = both_directions(edges)
    vals = nodes.select("graph_id", F.col("node_id").alias("dst"), F.col(value).alias("_v"))
    m = (directed.join(shuffled(vals), ["graph_id", "dst"])
         .groupBy("graph_id", F.col("src").alias("node_id")).agg(F.avg("_v").alias("_m")))
    return (nodes.join(shuffled(m), ["graph_id", "node_id"], "left")
            .withColumn(out, F.coalesce(F.col("_m"), F.lit(0.0))).drop("_m"))


def distinct_neighbours(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each pair of different nodes that an edge joins, in both directions and once: ``graph_id``, ``src``, ``dst``.

    Edges with an end that is no node are left out.
    """
    present = nodes.select("graph_id", "node_id")
    pairs = both_directions(edges.where("src <> dst")).distinct()
    for end in ("src", "dst"):
        pairs = pairs.join(shuffled(present.withColumnRenamed("node_id", end)), ["graph_id", end], "left_semi")
    return pairs.select("graph_id", "src", "dst")


def convolve(nodes: DataFrame, neighbours: DataFrame, sums: list[str], norms: list[str], rounds: int) -> DataFrame:
    """Nodes after rounds in which each takes up its neighbours' values; all columns go in one join a round.

    The columns ``sums`` grow by the neighbours' sum. The columns ``norms`` become the neighbours' sum, each value divided by
    the root of the product of both nodes' numbers of neighbours.
    """
    degree = neighbours.groupBy("graph_id", F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("_degree"))
    out = nodes.join(shuffled(degree), ["graph_id", "node_id"], "left")
    root = F.sqrt("_degree")
    for _ in range(rounds):
        sent = out.select("graph_id", F.col("node_id").alias("dst"), *sums, *[(F.col(name) / root).alias(name) for name in norms])
        met = (neighbours.join(shuffled(sent), ["graph_id", "dst"]).groupBy("graph_id", F.col("src").alias("node_id"))
               .agg(*[F.sum(name).alias(f"_{name}") for name in (*sums, *norms)]))
        none = F.lit(0.0)
        out = out.join(shuffled(met), ["graph_id", "node_id"], "left").select(
            "graph_id", "node_id", "_degree", *[(F.col(name) + F.coalesce(f"_{name}", none)).alias(name) for name in sums],
            *[F.coalesce(F.col(f"_{name}") / root, none).alias(name) for name in norms])
    return out.drop("_degree")


def gated_pool(nodes: DataFrame, gate: Column, value: Column) -> DataFrame:
    """Per graph: mean of ``value`` and the softmax(``gate``)-weighted sum of ``value``.

    The softmax is shifted by each graph's maximum gate for numerical safety; both passes
    are partial aggregates.
    """
    base = nodes.select("graph_id", gate.cast("double").alias("_g"), value.cast("double").alias("_x"))
    mx = base.groupBy("graph_id").agg(F.max("_g").alias("_gmax"))
    e = base.join(shuffled(mx), "graph_id").withColumn("_e", F.exp(F.col("_g") - F.col("_gmax")))
    return e.groupBy("graph_id").agg(F.avg("_x").alias("mean"),
                                     (F.sum(F.col("_e") * F.col("_x")) / F.sum("_e")).alias("gated"))


def vocabulary_map(df: DataFrame, col: str, start: int = 0) -> DataFrame:
    """A one-row table holding ``map<level, code>`` over sorted distinct non-null levels.

    Built with ``collect_list`` of distinct levels, so it is bounded by the column's
    cardinality (elements, characters), not by the data.
    """
    levels = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_lv")).distinct()
    arr = levels.agg(F.array_sort(F.collect_list("_lv")).alias("_lvs"))
    return arr.select(F.map_from_arrays("_lvs", F.sequence(F.lit(start), F.size("_lvs") + start - 1)).alias("vocab"))


def morgan_bits(nodes: DataFrame, edges: DataFrame, radius: int = 2, bits: int = 2048) -> DataFrame:
    """Circular neighbourhood fingerprint bits per graph (an extended-connectivity scheme).

    Round 0 hashes each atom's invariants (element, degree, hydrogens, charge, ring flag);
    each later round hashes the atom's previous identifier with the sorted list of
    (bond order, neighbour identifier). Every identifier of every round sets bit
    ``pmod(id, bits)``. Returns ``graph_id, bits array<int>, n_bits``; graphs with no atoms
    are the caller's to add with empty bits.
    """
    deg = degrees(nodes, edges)
    cur = (nodes.join(shuffled(deg), ["graph_id", "node_id"])
           .select("graph_id", "node_id",
                   F.xxhash64(F.col("element"), F.col("degree"), F.col("hydrogens"), F.col("charge"),
                              F.col("in_ring")).alias("ident")))
    ids = [cur]
    directed = both_directions(edges, ["bond_order"])
    for _ in range(radius):
        nb = cur.select("graph_id", F.col("node_id").alias("dst"), F.col("ident").alias("_nid"))
        env = (directed.join(shuffled(nb), ["graph_id", "dst"])
               .groupBy("graph_id", F.col("src").alias("node_id"))
               .agg(F.array_sort(F.collect_list(F.struct(F.col("bond_order"), F.col("_nid")))).alias("_env")))
        cur = (cur.join(shuffled(env), ["graph_id", "node_id"], "left")
               .select("graph_id", "node_id",
                       F.xxhash64(F.col("ident"), F.coalesce(F.col("_env"), F.array().cast(
                           "array<struct<bond_order:double,_nid:bigint>>"))).alias("ident")))
        ids.append(cur)
    allids = ids[0]
    for x in ids[1:]:
        allids = allids.unionByName(x)
    return (allids.select("graph_id", F.pmod(F.col("ident"), F.lit(bits)).cast("int").alias("bit")).distinct()
            .groupBy("graph_id").agg(F.array_sort(F.collect_list("bit")).alias("bits"))
            .withColumn("n_bits", F.size("bits").cast("bigint")))


# Bond stereo classes, in the order of the one-hot columns.
STEREO_CLASSES = ["STEREONONE", "STEREOE", "STEREOZ", "STEREOANY"]


def edge_features(edges: DataFrame) -> DataFrame:
    """Per bond: order (1, 1.5, 2 or 3), conjugation and ring flags as 0/1, and one-hot stereo class."""
    return edges.withColumns({
        "bond_order": F.col("bond_order").cast("double"),
        "conjugated": F.coalesce(F.col("conjugated"), F.lit(False)).cast("int"),
        "in_ring": F.coalesce(F.col("in_ring"), F.lit(False)).cast("int"),
        **{f"stereo_{s[6:].lower()}": F.coalesce(F.col("stereo") == F.lit(s), F.lit(False)).cast("int")
           for s in STEREO_CLASSES}})


def adjacency_to_edges(df: DataFrame, graph_col: str, matrix_col: str, weight_col: str | None = None) -> DataFrame:
    """Cells equal to 1 of a square adjacency matrix become ``(graph, src, dst, weight)`` edges.

    ``weight_col`` names a matching matrix of edge weights (1.0 when absent). Both matrices are
    exploded per row, so no graph is gathered anywhere.
    """
    rows = df.select(graph_col, F.posexplode(matrix_col).alias("src", "_row"),
                     *([F.col(weight_col)] if weight_col else []))
    cells = rows.select(graph_col, "src", F.posexplode("_row").alias("dst", "_v"),
                        *([F.col(weight_col)[F.col("src")].alias("_wrow")] if weight_col else []))
    weight = F.col("_wrow")[F.col("dst")].cast("double") if weight_col else F.lit(1.0)
    return cells.where(F.col("_v") == 1).select(graph_col, F.col("src").cast("int"), F.col("dst").cast("int"),
                                                weight.alias("weight"))
