"""Molecule jobs: graph tables of atoms and bonds, descriptors, encodings and regression scoring.

``molecules(ID, Canonical_Smiles, Inhibition)`` holds the compounds (null Inhibition marks
the scoring set); ``atoms`` and ``bonds`` hold one row per atom and per bond of each valid
molecule, keyed by ``graph_id`` = molecule ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators.graphs import both_directions, degrees, gated_pool, morgan_bits, neighbour_mean, vocabulary_map
from plinth.operators.metrics import regression_metrics
from plinth.operators.rows import materialize, shuffled
from plinth.session import output_dir, require_checkpoint_dir
from plinth.sources.files import write_csv
from plinth.sources.tables import read_table

# Standard atomic masses of the common elements (others count 0), and hydrogen's.
ELEMENT_MASS = {"C": 12.011, "N": 14.007, "O": 15.999, "S": 32.06, "F": 18.998, "Cl": 35.45, "Br": 79.904,
                "P": 30.974, "I": 126.904, "B": 10.81}
HYDROGEN_MASS = 1.008
# Covalent radius (Å) looked up per atom; other elements use 1.0.
ELEMENT_RADIUS = {"C": 0.77, "N": 0.75, "O": 0.73, "S": 1.02}
# Voxel channels: the ten common elements in channel order.
VOXEL_ELEMENTS = ["C", "N", "O", "S", "F", "Cl", "Br", "P", "I", "B"]
DESCRIPTOR_COLS = ["n_atoms", "n_heavy", "weight", "n_bonds", "n_ring_bonds", "frac_sp3_c", "n_rotatable"]


def _lit_map(d: dict):
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def atoms(spark, data_dir, cols=None):
    return read_table(spark, data_dir, "atoms", cols)


def bonds(spark, data_dir, cols=None):
    return read_table(spark, data_dir, "bonds", cols)


def _sql_case(col: str, mapping: dict, default: str) -> str:
    return "CASE " + " ".join(f"WHEN {col} = '{k}' THEN {v}" for k, v in mapping.items()) + f" ELSE {default} END"


# --------------------------------------------------------------------------- validity

def molecule_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag molecules without any atom row (unusable structure); write them apart."""
    mol = read_table(spark, data_dir, "molecules", ["ID"])
    n = atoms(spark, data_dir, ["graph_id"]).groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_atoms"))
    out = (mol.join(n, mol.ID == n.graph_id, "left")
           .select("ID", F.col("n_atoms").isNotNull().alias("is_valid"),
                   F.coalesce("n_atoms", F.lit(0)).cast("bigint").alias("n_atoms")))
    out.where(~F.col("is_valid")).write.mode("overwrite").parquet(out_dir or output_dir(spark, "molecule_quarantine"))
    return out


MOLECULE_QUARANTINE_SQL = """
SELECT m.ID, a.n IS NOT NULL AS is_valid, coalesce(a.n, 0)::BIGINT AS n_atoms
FROM molecules m LEFT JOIN (SELECT graph_id, count(*) AS n FROM atoms GROUP BY graph_id) a ON m.ID = a.graph_id
"""


# --------------------------------------------------------------------------- descriptors

def descriptors(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Additive descriptors per graph: atom counts, weight, bond counts, sp3 carbon share, rotatable bonds."""
    mass = F.coalesce(F.try_element_at(_lit_map(ELEMENT_MASS), F.col("element")), F.lit(0.0))
    a = nodes.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n_atoms"),
        F.count_if(F.col("element") != "H").alias("n_heavy"),
        (F.sum(mass) + F.lit(HYDROGEN_MASS) * F.sum("hydrogens")).alias("weight"),
        F.count_if(F.col("element") == "C").alias("_nc"),
        F.count_if((F.col("element") == "C") & (F.col("hybridisation") == "SP3")).alias("_nc3"))
    deg = degrees(nodes, edges)
    ds = deg.select("graph_id", F.col("node_id").alias("src"), F.col("degree").alias("_ds"))
    dd = deg.select("graph_id", F.col("node_id").alias("dst"), F.col("degree").alias("_dd"))
    e = edges.join(shuffled(ds), ["graph_id", "src"], "left").join(shuffled(dd), ["graph_id", "dst"], "left")
    b = e.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n_bonds"), F.count_if(F.col("in_ring")).alias("n_ring_bonds"),
        F.count_if((F.col("bond_order") == 1.0) & ~F.col("in_ring") & (F.col("_ds") >= 2) & (F.col("_dd") >= 2))
        .alias("n_rotatable"))
    j = a.join(shuffled(b), "graph_id", "left")
    return j.select("graph_id", "n_atoms", "n_heavy", "weight",
                    F.coalesce("n_bonds", F.lit(0)).cast("bigint").alias("n_bonds"),
                    F.coalesce("n_ring_bonds", F.lit(0)).cast("bigint").alias("n_ring_bonds"),
                    F.when(F.col("_nc") > 0, F.col("_nc3") / F.col("_nc")).alias("frac_sp3_c"),
                    F.coalesce("n_rotatable", F.lit(0)).cast("bigint").alias("n_rotatable"))


def molecule_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive descriptors per molecule graph from the atom and bond tables."""
    return descriptors(atoms(spark, data_dir), bonds(spark, data_dir))


_DEGREE_SQL = """deg AS (
  SELECT graph_id, node_id, count(*) AS d FROM (
    SELECT graph_id, src AS node_id FROM bonds UNION ALL SELECT graph_id, dst FROM bonds) GROUP BY ALL)"""

MOLECULE_DESCRIPTORS_SQL = f"""
WITH {_DEGREE_SQL},
a AS (
  SELECT graph_id, count(*) AS n_atoms, count(*) FILTER (WHERE element <> 'H') AS n_heavy,
         sum({_sql_case('element', ELEMENT_MASS, '0.0')}) + 1.008 * sum(hydrogens) AS weight,
         count(*) FILTER (WHERE element = 'C') AS nc,
         count(*) FILTER (WHERE element = 'C' AND hybridisation = 'SP3') AS nc3
  FROM atoms GROUP BY graph_id),
b AS (
  SELECT b.graph_id, count(*) AS n_bonds, count(*) FILTER (WHERE b.in_ring) AS n_ring_bonds,
         count(*) FILTER (WHERE b.bond_order = 1.0 AND NOT b.in_ring AND ds.d >= 2 AND dd.d >= 2) AS n_rotatable
  FROM bonds b LEFT JOIN deg ds ON b.graph_id = ds.graph_id AND b.src = ds.node_id
  LEFT JOIN deg dd ON b.graph_id = dd.graph_id AND b.dst = dd.node_id GROUP BY b.graph_id)
SELECT a.graph_id, a.n_atoms, a.n_heavy, a.weight, coalesce(b.n_bonds, 0)::BIGINT AS n_bonds,
       coalesce(b.n_ring_bonds, 0)::BIGINT AS n_ring_bonds,
       CASE WHEN nc > 0 THEN nc3 / nc END AS frac_sp3_c, coalesce(b.n_rotatable, 0)::BIGINT AS n_rotatable
FROM a LEFT JOIN b USING (graph_id)
"""


def molecule_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-atom feature rows: degree, element and hybridisation flags, charge, hydrogens, radius, aromatic."""
    nodes = atoms(spark, data_dir)
    deg = degrees(nodes, bonds(spark, data_dir, ["graph_id", "src", "dst"]))
    j = nodes.join(deg, ["graph_id", "node_id"], "left")
    def flag(c, v):
        return (F.col(c) == v).cast("int")

    return j.select("graph_id", "node_id", "degree", flag("element", "C").alias("is_c"),
                    flag("element", "N").alias("is_n"), flag("element", "O").alias("is_o"),
                    flag("hybridisation", "SP2").alias("is_sp2"), flag("hybridisation", "SP3").alias("is_sp3"),
                    "charge", "hydrogens",
                    F.coalesce(F.try_element_at(_lit_map(ELEMENT_RADIUS), F.col("element")), F.lit(1.0)).alias("radius"),
                    F.col("aromatic").cast("int").alias("aromatic"))


MOLECULE_NODE_FEATURES_SQL = f"""
WITH {_DEGREE_SQL}
SELECT a.graph_id, a.node_id, coalesce(deg.d, 0)::INT AS degree,
       (element = 'C')::INT AS is_c, (element = 'N')::INT AS is_n, (element = 'O')::INT AS is_o,
       (hybridisation = 'SP2')::INT AS is_sp2, (hybridisation = 'SP3')::INT AS is_sp3, charge, hydrogens,
       {_sql_case('element', ELEMENT_RADIUS, '1.0')} AS radius, aromatic::INT AS aromatic
FROM atoms a LEFT JOIN deg USING (graph_id, node_id)
"""


def molecule_directed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bond in both directions with its features, plus a zero-feature self-loop per atom."""
    b = bonds(spark, data_dir).select(
        "graph_id", "src", "dst", "bond_order", F.col("conjugated").cast("int").alias("conjugated"),
        F.col("in_ring").cast("int").alias("in_ring"), (F.col("stereo") == "STEREOE").cast("int").alias("is_e"),
        (F.col("stereo") == "STEREOZ").cast("int").alias("is_z"))
    feats = ["bond_order", "conjugated", "in_ring", "is_e", "is_z"]
    loops = atoms(spark, data_dir, ["graph_id", "node_id"]).select(
        "graph_id", F.col("node_id").alias("src"), F.col("node_id").alias("dst"), F.lit(0.0).alias("bond_order"),
        *[F.lit(0).alias(c) for c in feats[1:]])
    return both_directions(b, feats).unionByName(loops)


MOLECULE_DIRECTED_EDGES_SQL = """
WITH b AS (
  SELECT graph_id, src, dst, bond_order, conjugated::INT AS conjugated, in_ring::INT AS in_ring,
         (stereo = 'STEREOE')::INT AS is_e, (stereo = 'STEREOZ')::INT AS is_z FROM bonds)
SELECT graph_id, src, dst, bond_order, conjugated, in_ring, is_e, is_z FROM b
UNION ALL SELECT graph_id, dst, src, bond_order, conjugated, in_ring, is_e, is_z FROM b
UNION ALL SELECT graph_id, node_id, node_id, 0.0, 0, 0, 0, 0 FROM atoms
"""


def molecule_composition_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element composition formula of each graph's non-ring atoms, symbols in code-point order."""
    a = atoms(spark, data_dir, ["graph_id", "element", "hydrogens", "in_ring"])
    chain = a.where(~F.col("in_ring"))
    counts = chain.groupBy("graph_id", "element").agg(F.count(F.lit(1)).alias("n")).unionByName(
        chain.groupBy("graph_id").agg(F.lit("H").alias("element"), F.sum("hydrogens").alias("n")))
    tot = counts.groupBy("graph_id", "element").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
    parts = tot.groupBy("graph_id").agg(F.array_sort(F.collect_list(F.struct("element", "n"))).alias("p"))
    formula = parts.select("graph_id", F.array_join(F.transform("p", lambda s: F.concat(
        s["element"], F.when(s["n"] == 1, F.lit("")).otherwise(s["n"].cast("string")))), "").alias("formula"))
    return a.select("graph_id").distinct().join(formula, "graph_id", "left")


MOLECULE_COMPOSITION_FORMULA_SQL = """
WITH c AS (
  SELECT graph_id, element, count(*) AS n FROM atoms WHERE NOT in_ring GROUP BY ALL
  UNION ALL SELECT graph_id, 'H', sum(hydrogens) FROM atoms WHERE NOT in_ring GROUP BY graph_id),
t AS (SELECT graph_id, element, sum(n) AS n FROM c GROUP BY ALL HAVING sum(n) > 0),
f AS (
  SELECT graph_id, string_agg(element || CASE WHEN n = 1 THEN '' ELSE n::BIGINT::VARCHAR END, ''
                             ORDER BY element COLLATE "C") AS formula
  FROM t GROUP BY graph_id)
SELECT g.graph_id, f.formula FROM (SELECT DISTINCT graph_id FROM atoms) g LEFT JOIN f USING (graph_id)
"""


def molecule_padded_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric adjacency and bond-order cells, each graph centred in an M x M frame (M = largest graph)."""
    n = atoms(spark, data_dir, ["graph_id"]).groupBy("graph_id").agg(F.count(F.lit(1)).alias("_n"))
    mx = n.agg(F.max("_n").alias("_m"))
    off = n.crossJoin(F.broadcast(mx)).select("graph_id", F.floor((F.col("_m") - F.col("_n")) / 2).cast("int").alias("_o"))
    b = both_directions(bonds(spark, data_dir, ["graph_id", "src", "dst", "bond_order"]), ["bond_order"])
    return b.join(off, "graph_id").select("graph_id", (F.col("src") + F.col("_o")).alias("i"),
                                           (F.col("dst") + F.col("_o")).alias("j"), F.lit(1).alias("adjacency"),
                                           "bond_order")


MOLECULE_PADDED_ADJACENCY_SQL = """
WITH n AS (SELECT graph_id, count(*) AS n FROM atoms GROUP BY graph_id),
o AS (SELECT graph_id, ((SELECT max(n) FROM n) - n) // 2 AS o FROM n),
b AS (SELECT graph_id, src, dst, bond_order FROM bonds UNION ALL SELECT graph_id, dst, src, bond_order FROM bonds)
SELECT b.graph_id, (src + o)::INT AS i, (dst + o)::INT AS j, 1 AS adjacency, bond_order FROM b JOIN o USING (graph_id)
"""


def molecule_neighbour_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two hops of mean neighbour aggregation of ``hydrogens + charge``."""
    nodes = atoms(spark, data_dir, ["graph_id", "node_id", "hydrogens", "charge"]).withColumn(
        "v0", (F.col("hydrogens") + F.col("charge")).cast("double"))
    edges = bonds(spark, data_dir, ["graph_id", "src", "dst"])
    h1 = neighbour_mean(nodes, edges, "v0", "v1")
    h2 = neighbour_mean(h1, edges, "v1", "v2")
    return h2.select("graph_id", "node_id", "v1", "v2")


MOLECULE_NEIGHBOUR_MEAN_SQL = """
WITH e AS (SELECT graph_id, src, dst FROM bonds UNION ALL SELECT graph_id, dst, src FROM bonds),
a AS (SELECT graph_id, node_id, (hydrogens + charge)::DOUBLE AS v0 FROM atoms),
m1 AS (SELECT e.graph_id, e.src AS node_id, avg(a.v0) AS v FROM e JOIN a ON e.graph_id = a.graph_id AND e.dst = a.node_id GROUP BY ALL),
h1 AS (SELECT a.*, coalesce(m1.v, 0.0) AS v1 FROM a LEFT JOIN m1 USING (graph_id, node_id)),
m2 AS (SELECT e.graph_id, e.src AS node_id, avg(h1.v1) AS v FROM e JOIN h1 ON e.graph_id = h1.graph_id AND e.dst = h1.node_id GROUP BY ALL)
SELECT h1.graph_id, h1.node_id, h1.v1, coalesce(m2.v, 0.0) AS v2 FROM h1 LEFT JOIN m2 USING (graph_id, node_id)
"""


def molecule_pool_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hydrogens and softmax-gated (gate = charge + hydrogens) hydrogen sum per graph."""
    a = atoms(spark, data_dir, ["graph_id", "charge", "hydrogens"])
    p = gated_pool(a, F.col("charge") + F.col("hydrogens"), F.col("hydrogens"))
    return p.select("graph_id", F.col("mean").alias("mean_h"), F.col("gated").alias("gated_h"))


MOLECULE_POOL_GRAPH_SQL = """
WITH a AS (SELECT graph_id, (charge + hydrogens)::DOUBLE AS g, hydrogens::DOUBLE AS h FROM atoms),
m AS (SELECT graph_id, max(g) AS gm FROM a GROUP BY graph_id)
SELECT graph_id, avg(h) AS mean_h, sum(exp(g - gm) * h) / sum(exp(g - gm)) AS gated_h
FROM a JOIN m USING (graph_id) GROUP BY graph_id
"""


def molecule_node_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element symbols of each graph in node order, with their index in the sorted element vocabulary."""
    a = atoms(spark, data_dir, ["graph_id", "node_id", "element"])
    vocab = vocabulary_map(a, "element", start=0)
    seq = a.groupBy("graph_id").agg(F.array_sort(F.collect_list(F.struct("node_id", "element"))).alias("_s"))
    seq = seq.crossJoin(F.broadcast(vocab))
    return seq.select("graph_id", F.transform("_s", lambda s: s["element"]).alias("elements"),
                      F.transform("_s", lambda s: F.element_at(F.col("vocab"), s["element"]).cast("int")).alias("codes"))


MOLECULE_NODE_SEQUENCE_SQL = """
WITH v AS (SELECT element, (row_number() OVER (ORDER BY element COLLATE "C") - 1)::INT AS code
           FROM (SELECT DISTINCT element FROM atoms))
SELECT graph_id, list(a.element ORDER BY node_id) AS elements, list(v.code ORDER BY node_id) AS codes
FROM atoms a JOIN v USING (element) GROUP BY graph_id
"""


def molecule_char_encoding(spark: SparkSession, data_dir: str, max_len: int = 128) -> DataFrame:
    """Fixed-length character codes of structure text from a vocabulary fitted on labelled molecules."""
    mol = read_table(spark, data_dir, "molecules", ["ID", "Canonical_Smiles", "Inhibition"])
    chars = mol.select("ID", "Inhibition", F.regexp_extract_all(F.coalesce("Canonical_Smiles", F.lit("")),
                                                                 F.lit("(?s)."), 0).alias("_c"))
    fit = chars.where(F.col("Inhibition").isNotNull()).select(F.explode("_c").alias("ch"))
    vocab = vocabulary_map(fit, "ch", start=1)
    j = chars.crossJoin(F.broadcast(vocab))
    codes = F.transform(F.slice("_c", 1, max_len), lambda ch: F.coalesce(F.element_at(F.col("vocab"), ch), F.lit(0)))
    pad = F.array_repeat(F.lit(0), F.lit(max_len) - F.size(codes))
    return j.select("ID", F.concat(codes, pad).cast("array<int>").alias("codes"))


def molecule_voxel_occupancy(spark: SparkSession, data_dir: str, grid: int = 32, resolution: float = 2.0) -> DataFrame:
    """Occupied cells of a centred grid per graph, one channel per common element."""
    a = atoms(spark, data_dir, ["graph_id", "element", "x", "y", "z"])
    full = a.groupBy("graph_id").agg(F.count(F.lit(1)).alias("_n"), F.count("x").alias("_nx"),
                                     F.count("y").alias("_ny"), F.count("z").alias("_nz"),
                                     F.avg("x").alias("_mx"), F.avg("y").alias("_my"), F.avg("z").alias("_mz"))
    full = full.where((F.col("_nx") == F.col("_n")) & (F.col("_ny") == F.col("_n")) & (F.col("_nz") == F.col("_n")))
    chan = F.array_position(F.array(*[F.lit(e) for e in VOXEL_ELEMENTS]), F.col("element")) - 1
    def cell(c, m):
        return F.bround((F.col(c) - F.col(m)) / resolution + grid / 2 - 1, 0).cast("int")

    v = a.join(full, "graph_id").select("graph_id", chan.cast("int").alias("channel"),
                                        cell("x", "_mx").alias("cx"), cell("y", "_my").alias("cy"),
                                        cell("z", "_mz").alias("cz"))
    inside = (F.col("channel") >= 0)
    for c in ("cx", "cy", "cz"):
        inside = inside & (F.col(c) >= 0) & (F.col(c) < grid)
    return v.where(inside).distinct()


MOLECULE_VOXEL_OCCUPANCY_SQL = """
WITH g AS (
  SELECT graph_id, avg(x) AS mx, avg(y) AS my, avg(z) AS mz FROM atoms GROUP BY graph_id
  HAVING count(x) = count(*) AND count(y) = count(*) AND count(z) = count(*)),
v AS (
  SELECT a.graph_id, (list_position(['C','N','O','S','F','Cl','Br','P','I','B'], a.element) - 1)::INT AS channel,
         round_even((a.x - g.mx) / 2.0 + 15, 0)::INT AS cx, round_even((a.y - g.my) / 2.0 + 15, 0)::INT AS cy,
         round_even((a.z - g.mz) / 2.0 + 15, 0)::INT AS cz
  FROM atoms a JOIN g USING (graph_id))
SELECT DISTINCT * FROM v
WHERE channel >= 0 AND cx BETWEEN 0 AND 31 AND cy BETWEEN 0 AND 31 AND cz BETWEEN 0 AND 31
"""


def molecule_fingerprint(spark: SparkSession, data_dir: str, radius: int = 2, bits: int = 2048) -> DataFrame:
    """Circular neighbourhood fingerprint bits per molecule graph."""
    return morgan_bits(atoms(spark, data_dir), bonds(spark, data_dir), radius, bits)


def molecule_induced_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-ring atoms and the bonds between them, renumbered 0.. per graph; isolated kept atoms have null dst."""
    a = atoms(spark, data_dir, ["graph_id", "node_id", "in_ring"]).where(~F.col("in_ring"))
    kept = a.withColumn("new_id", (F.row_number().over(Window.partitionBy("graph_id").orderBy("node_id")) - 1)
                        .cast("int"))
    s = kept.select("graph_id", F.col("node_id").alias("src"), F.col("new_id").alias("_ns"))
    d = kept.select("graph_id", F.col("node_id").alias("dst"), F.col("new_id").alias("_nd"))
    e = bonds(spark, data_dir, ["graph_id", "src", "dst"]).join(s, ["graph_id", "src"]).join(d, ["graph_id", "dst"])
    edges = e.select("graph_id", F.col("_ns").alias("src"), F.col("_nd").alias("dst"))
    touched = edges.select("graph_id", F.col("src").alias("new_id")).unionByName(
        edges.select("graph_id", F.col("dst").alias("new_id")))
    isolated = kept.join(touched, ["graph_id", "new_id"], "left_anti").select(
        "graph_id", F.col("new_id").alias("src"), F.lit(None).cast("int").alias("dst"))
    return edges.unionByName(isolated)


MOLECULE_INDUCED_SUBGRAPH_SQL = """
WITH k AS (SELECT graph_id, node_id, (row_number() OVER (PARTITION BY graph_id ORDER BY node_id) - 1)::INT AS nid
           FROM atoms WHERE NOT in_ring),
e AS (SELECT b.graph_id, s.nid AS src, d.nid AS dst FROM bonds b
      JOIN k s ON b.graph_id = s.graph_id AND b.src = s.node_id JOIN k d ON b.graph_id = d.graph_id AND b.dst = d.node_id)
SELECT * FROM e
UNION ALL
SELECT graph_id, nid, NULL::INT FROM k
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.graph_id = k.graph_id AND (e.src = k.nid OR e.dst = k.nid))
"""


def molecule_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count column per element of the sorted element vocabulary, per molecule (0 when absent).

    The vocabulary (distinct element symbols) is read first so the pivot has fixed columns.
    """
    a = atoms(spark, data_dir, ["graph_id", "element"])
    vocab = sorted(r["element"] for r in a.select("element").distinct().collect() if r["element"] is not None)
    return a.groupBy("graph_id").pivot("element", vocab).count().fillna(0)


MOLECULE_CHAR_ENCODING_SQL = """
WITH c AS (SELECT ID, Inhibition, regexp_extract_all(coalesce(Canonical_Smiles, ''), '(?s).') AS cs FROM molecules),
v AS (SELECT ch, row_number() OVER (ORDER BY ch COLLATE "C")::INT AS code
      FROM (SELECT DISTINCT unnest(cs) AS ch FROM c WHERE Inhibition IS NOT NULL)),
e AS (SELECT ID, i, coalesce(v.code, 0) AS code
      FROM (SELECT ID, unnest(range(1, 129)) AS i FROM c) p
      LEFT JOIN c USING (ID) LEFT JOIN v ON v.ch = c.cs[p.i])
SELECT ID, list(code ORDER BY i)::INT[] AS codes FROM e GROUP BY ID
"""


# --------------------------------------------------------------------------- feature selection

def drop_correlated(df: DataFrame, cols: list[str], threshold: float = 0.9) -> DataFrame:
    """Keep flag per column: dropped when |r| exceeds ``threshold`` with any earlier column, dropped or not.

    All pairwise correlations come from one aggregate pass; the decision reads the small
    pair table (columns squared, not rows).
    """
    from plinth.operators.stats import correlation_pairs
    pairs = correlation_pairs(df, cols).collect()
    dropped = {p["b"] for p in pairs if p["r"] is not None and abs(p["r"]) > threshold}
    spark = df.sparkSession
    return spark.createDataFrame([(c, c not in dropped) for c in cols], "column_name string, kept boolean")


def molecule_drop_correlated(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Descriptor columns kept after dropping those highly correlated with an earlier one."""
    return drop_correlated(molecule_descriptors(spark, data_dir), DESCRIPTOR_COLS, threshold)


def _drop_correlated_sql() -> str:
    pairs = [(DESCRIPTOR_COLS[i], DESCRIPTOR_COLS[j]) for i in range(len(DESCRIPTOR_COLS))
             for j in range(i + 1, len(DESCRIPTOR_COLS))]
    corr = "\nUNION ALL\n".join(
        f"SELECT '{b}' AS b, CASE WHEN stddev_pop({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0 "
        f"AND stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0 THEN corr({a}, {b}) ELSE 0 END AS r "
        f"FROM d" for a, b in pairs)
    names = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {i} AS pos" for i, c in enumerate(DESCRIPTOR_COLS))
    return (MOLECULE_DESCRIPTORS_SQL.replace("\nSELECT a.graph_id, a.n_atoms", ",\nd AS (SELECT a.graph_id, a.n_atoms", 1)
            .rstrip() + f"),\nc AS ({corr})\nSELECT n.column_name, NOT EXISTS (SELECT 1 FROM c WHERE c.b = n.column_name "
            f"AND abs(c.r) > 0.9) AS kept FROM ({names}) n\n")


MOLECULE_DROP_CORRELATED_SQL = _drop_correlated_sql()


# --------------------------------------------------------------------------- scores and searches

def prediction_intervals(df: DataFrame, key: str, p: str) -> DataFrame:
    """Per key: mean, population deviation and interpolated 2.5 / 97.5 percentiles of ``p``."""
    g = df.groupBy(key).agg(F.avg(p).alias("mean"), F.stddev_pop(p).alias("std"),
                            F.percentile(F.col(p), [0.025, 0.975]).alias("_q"))
    return g.select(key, "mean", "std", F.col("_q")[0].alias("p025"), F.col("_q")[1].alias("p975"))


def molecule_pca(spark: SparkSession, data_dir: str, variance: float = 0.95) -> DataFrame:
    """Principal components of standardised descriptors; keeps the fewest reaching ``variance``.

    Missing descriptors (no carbon) take the column mean before scaling. MLlib's PCA forms
    the d x d covariance with a distributed aggregate, so only that matrix reaches the driver.
    """
    from pyspark.ml.feature import PCA, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from plinth.operators.encoding import apply_standard_scale, fit_standard_scale
    d = molecule_descriptors(spark, data_dir).withColumns({c: F.col(c).cast("double") for c in DESCRIPTOR_COLS})
    means = d.agg(*[F.avg(c).alias(c) for c in DESCRIPTOR_COLS]).first().asDict()
    d = d.fillna({c: (means[c] or 0.0) for c in DESCRIPTOR_COLS})
    stats = fit_standard_scale(d, DESCRIPTOR_COLS)
    z = apply_standard_scale(d, stats, DESCRIPTOR_COLS)
    zcols = [f"{c}_z" for c in DESCRIPTOR_COLS]
    vec = VectorAssembler(inputCols=zcols, outputCol="_z").transform(z)
    full = PCA(k=len(zcols), inputCol="_z", outputCol="_pc").fit(vec)
    cum, k = 0.0, len(zcols)
    for i, v in enumerate(full.explainedVariance.toArray()):
        cum += float(v)
        if cum >= variance - 1e-12:
            k = i + 1
            break
    # PCA.transform projects without centring; the inputs are already centred by the scaling.
    out = full.transform(vec).select("graph_id", vector_to_array("_pc").alias("_a"))
    return out.select("graph_id", *[F.col("_a")[i].alias(f"pc_{i + 1}") for i in range(k)])


# --------------------------------------------------------------------------- model jobs

FEATURE_ELEMENTS = ["C", "N", "O", "S", "F", "Cl", "Br", "P"]


def molecule_features(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One numeric feature row per graph: descriptors, element counts, ring and charge sums, pooled atoms."""
    counts = nodes.groupBy("graph_id").agg(
        *[F.count_if(F.col("element") == e).cast("double").alias(f"n_{e.lower()}") for e in FEATURE_ELEMENTS],
        F.count_if(F.col("aromatic")).cast("double").alias("n_aromatic"),
        F.count_if(F.col("in_ring")).cast("double").alias("n_ring_atoms"),
        F.sum("charge").cast("double").alias("charge_sum"), F.sum("hydrogens").cast("double").alias("h_sum"))
    pool = gated_pool(nodes, F.col("charge") + F.col("hydrogens"), F.col("hydrogens")).select(
        "graph_id", F.col("mean").alias("mean_h"), F.col("gated").alias("gated_h"))
    d = descriptors(nodes, edges)
    out = d.join(shuffled(counts), "graph_id").join(shuffled(pool), "graph_id")
    return out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in out.columns if c != "graph_id"})


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("graph_id", "ID", "Inhibition", "fold")]


def _molecule_sets(spark, data_dir, seed: int = 42, k: int = 5):
    from plinth.operators.splits import hash_bucket
    mol = read_table(spark, data_dir, "molecules", ["ID", "Inhibition"])
    feats = materialize(molecule_features(atoms(spark, data_dir), bonds(spark, data_dir)))
    j = mol.join(feats, mol.ID == feats.graph_id).drop("graph_id")
    train = j.where(F.col("Inhibition").isNotNull()).withColumn(
        "fold", hash_bucket(F.col("ID"), str(seed), k).cast("int"))
    test = j.where(F.col("Inhibition").isNull())
    no_graph = mol.join(feats, mol.ID == feats.graph_id, "left_anti")
    return mol, train, test, no_graph, feature_names(feats)


BASE_LEARNERS = ("ridge", "gbt", "forest")


def _learners(seed: int):
    from plinth.operators.stacking import forest_learner, gbt_learner, ridge_learner
    return {"ridge": ridge_learner(1.0), "gbt": gbt_learner(max_iter=30, max_depth=4, seed=seed),
            "forest": forest_learner(num_trees=40, max_depth=6, seed=seed)}


def molecule_oof_stack(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42,
                       k: int = 5) -> DataFrame:
    """Out-of-fold base predictions for every training molecule and a nested-fold ridge stack.

    Returns ``(ID, model, fold, prediction)`` for each base model and 'stack'; test molecules
    have fold null. Molecules without atoms get the mean of the training labels, their own left out. Stored as Parquet.
    """
    from plinth.operators.splits import hash_bucket
    from plinth.operators.stacking import stacked_oof
    mol, train, test, no_graph, feats = _molecule_sets(spark, data_dir, seed, k)
    res = stacked_oof(train, test, "ID", "fold", k, feats, "Inhibition", _learners(seed))
    sums = mol.agg(F.sum("Inhibition").alias("_s"), F.count("Inhibition").alias("_n"))
    own = F.col("Inhibition").isNotNull().cast("int")
    mean = F.try_divide(F.col("_s") - F.coalesce("Inhibition", F.lit(0.0)), F.col("_n") - own)
    fold = F.when(own == 1, hash_bucket(F.col("ID"), str(seed), k).cast("int"))
    missing = (no_graph.crossJoin(F.broadcast(sums))
               .withColumn("model", F.explode(F.array(*[F.lit(n) for n in (*BASE_LEARNERS, "stack")])))
               .select("ID", "model", fold.alias("fold"), mean.alias("prediction")))
    out = res.unionByName(missing)
    path = out_dir or output_dir(spark, "molecule_oof_stack")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def molecule_ensemble_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42,
                          k: int = 5, accept_score: float | None = None) -> DataFrame:
    """Out-of-fold base models, a blend chosen by competition score, and test predictions in [0, 100].

    Logs every run. One whose blend reaches ``accept_score`` (by default, the score of predicting the mean) is kept: it
    stores the molecules without a graph, the out-of-fold and test predictions per model, and the submission CSV.
    """
    from plinth.operators.blending import simplex_score_search
    from plinth.operators.stacking import oof_predictions
    out = out_dir or output_dir(spark, "molecule_ensemble_job")
    mol, train, test, no_graph, feats = _molecule_sets(spark, data_dir, seed, k)
    require_checkpoint_dir(spark)
    train = train.checkpoint()
    oof, tst = oof_predictions(train, test, "ID", "fold", list(range(k)), feats, "Inhibition", _learners(seed))
    names = list(BASE_LEARNERS)
    wide = oof.groupBy("ID").pivot("model", names).agg(F.first("prediction")).join(
        train.select("ID", F.col("Inhibition").alias("y")), "ID")
    grid = simplex_score_search(wide, "y", tuple(names), parts=10)
    best = grid.where("best").first()
    weights = {"ridge": best["wa"], "gbt": best["wb"], "forest": best["wc"]}
    mean, deviation, span = train.agg(
        F.avg("Inhibition"), F.stddev_pop("Inhibition"), F.max("Inhibition") - F.min("Inhibition")).first()
    if accept_score is None:
        accept_score = 0.5 * (1 - min(deviation / span, 1)) if span else 0.0
    blend = sum((F.lit(w) * F.col(n) for n, w in weights.items()), F.lit(0.0))
    test_wide = tst.groupBy("ID").pivot("model", names).agg(F.first("prediction"))
    pred = test_wide.select("ID", F.least(F.greatest(blend, F.lit(0.0)), F.lit(100.0)).alias("Inhibition"))
    rest = mol.where(F.col("Inhibition").isNull()).join(pred, "ID", "left_anti").select(
        "ID", F.lit(float(mean)).alias("Inhibition"))
    result = pred.unionByName(rest)
    from plinth.sources.files import append_run_metrics
    append_run_metrics(spark, f"{out}/runs", "molecule_ensemble_job", seed, {"weights": weights, "folds": k},
                       {"oof_blend_score": best["score"]})
    if best["score"] >= accept_score:
        no_graph.write.mode("overwrite").parquet(f"{out}/quarantine")
        oof.write.mode("overwrite").parquet(f"{out}/oof")
        tst.write.mode("overwrite").parquet(f"{out}/test_predictions")
        write_csv(result, f"{out}/submission")
    return result


# --------------------------------------------------------------------------- size imputation

# Graph counts that place molecules for the nearest-neighbour search; integer-valued, so
# a unit grid cell holds few distinct vectors.
SIZE_NEIGHBOUR_FEATURES = ["n_atoms", "n_bonds", "n_aromatic"]


def radius_of_gyration(nodes: DataFrame) -> DataFrame:
    """Per graph: atom, aromatic counts and the radius of gyration of atom positions (null without coordinates).

    One aggregate pass: ``rg^2 = mean(|r|^2) - |mean(r)|^2``, clamped at zero against rounding.
    """
    sq = F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z")
    g = nodes.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("n_atoms"), F.count_if(F.col("aromatic")).alias("n_aromatic"),
        F.count("x").alias("_nx"), F.avg(sq).alias("_m2"),
        F.avg("x").alias("_mx"), F.avg("y").alias("_my"), F.avg("z").alias("_mz"))
    var = F.col("_m2") - (F.col("_mx") ** 2 + F.col("_my") ** 2 + F.col("_mz") ** 2)
    return g.select("graph_id", "n_atoms", "n_aromatic",
                    F.when(F.col("_nx") == F.col("n_atoms"), F.sqrt(F.greatest(var, F.lit(0.0))))
                    .alias("radius_of_gyration"))


def molecule_knn_impute(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Radius of gyration per molecule graph; graphs without coordinates get the mean of the
    ``k`` nearest graphs (by atom, bond and aromatic counts) that have it.

    Returns ``(ID, n_atoms, n_bonds, n_aromatic, radius_of_gyration, imputed, n_neighbours)``.
    """
    from plinth.operators.imputation import knn_mean_fill
    require_checkpoint_dir(spark)
    size = radius_of_gyration(atoms(spark, data_dir, ["graph_id", "aromatic", "x", "y", "z"]))
    nb = bonds(spark, data_dir, ["graph_id"]).groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_bonds"))
    g = size.join(nb, "graph_id", "left").withColumn("n_bonds", F.coalesce("n_bonds", F.lit(0)))
    filled = knn_mean_fill(g.withColumnRenamed("graph_id", "ID"), "ID", SIZE_NEIGHBOUR_FEATURES,
                           "radius_of_gyration", k=k)
    return (g.withColumnRenamed("graph_id", "ID").drop("radius_of_gyration").join(filled, "ID")
            .select("ID", F.col("n_atoms").cast("bigint"), F.col("n_bonds").cast("bigint"),
                    F.col("n_aromatic").cast("bigint"), "radius_of_gyration", "imputed", "n_neighbours"))


def _labelled_descriptors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    mol = read_table(spark, data_dir, "molecules", ["ID", "Inhibition"]).where(F.col("Inhibition").isNotNull())
    d = molecule_descriptors(spark, data_dir)
    cols = [c for c in d.columns if c != "graph_id"]
    return mol.join(d, mol.ID == d.graph_id).drop("graph_id"), cols


def molecule_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptor columns ranked by Pearson correlation with inhibition over labelled molecules.

    Correlation is 0 for a constant column. Returns ``(feature, r, abs_r, rank)``; rank 1 is the
    strongest absolute correlation, ties by name.
    """
    from plinth.operators.stats import target_correlation
    j, cols = _labelled_descriptors(spark, data_dir)
    return target_correlation(j, cols, "Inhibition")


def molecule_tail_contrast(spark: SparkSession, data_dir: str, frac: float = 0.2) -> DataFrame:
    """Per descriptor: mean over the top fifth of labelled molecules by inhibition minus the bottom fifth.

    Ties in inhibition are broken by molecule id. Returns ``(feature, top_mean, bottom_mean, contrast)``.
    """
    from plinth.operators.stats import tail_contrast
    j, cols = _labelled_descriptors(spark, data_dir)
    return tail_contrast(j, cols, "Inhibition", "ID", frac)
