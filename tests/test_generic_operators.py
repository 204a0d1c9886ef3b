"""Schema utilities, row selection, statistics, encodings, splits and shares on test-built frames."""

import math
import random

import duckdb
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from plinth.operators import rows, schema, stats


def _frame(spark):
    rng = random.Random(3)
    data = []
    for i in range(200):
        a = rng.gauss(0, 1)
        data.append((f"r{i:03d}", a, 2 * a + rng.gauss(0, 0.1), None if i % 17 == 0 else rng.gauss(0, 1),
                     5.0, rng.choice(["x", "y", "z"]), float(i % 9)))
    return spark.createDataFrame(data, "id string, a double, b double, c double, k double, cat string, t double")


def test_schema_utilities(spark):
    df = _frame(spark)
    assert rename_ok(schema.rename_columns(df, {"a": "alpha", "missing": "m"}).columns)
    assert schema.select_columns(df, prefix="c").columns == ["c", "cat"]
    assert schema.select_columns(df, dtype=DoubleType, exclude=["k"]).columns == ["a", "b", "c", "t"]
    other = df.select("id", "b", "cat").withColumn("extra", F.lit(1))
    assert schema.shared_features(df, other, exclude=["id"]) == ["b", "cat"]
    assert schema.shared_features(df, other, numeric_only=True) == ["b"]
    aligned = schema.align_schema(other, df)
    assert aligned.columns == df.columns and aligned.where("a != 0").count() == 0
    roles = schema.column_roles(df)
    assert roles["a"] == "numeric" and roles["cat"] == "categorical" and roles["id"] == "other"
    assert "k" not in schema.drop_constant_columns(df, df).columns
    kept = schema.drop_null_columns([df, df.select("id", "a")], how="any")
    assert "c" not in kept[0].columns and "a" in kept[1].columns


def rename_ok(cols):
    return cols[:2] == ["id", "alpha"]


def test_correlations_and_contrast_match_duckdb(spark):
    df = _frame(spark)
    pdf = df.toPandas()
    con = duckdb.connect()
    con.register("t", pdf)
    m = {(r.a, r.b): r.r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    want = con.sql("SELECT corr(a, c) FROM t WHERE a IS NOT NULL AND c IS NOT NULL").fetchall()[0][0]
    assert math.isclose(m[("a", "c")], want, rel_tol=1e-9) and m[("c", "a")] == m[("a", "c")] and m[("b", "b")] == 1.0
    tc = stats.target_correlation(df, ["a", "c", "k"], "b").collect()
    assert tc[0].feature == "a" and tc[-1].feature in ("c", "k") and {r.rank for r in tc} == {1, 2, 3}
    assert [r.r for r in tc if r.feature == "k"] == [0.0]
    got = {r.feature: r for r in stats.tail_contrast(df, ["a", "c"], "t", "id", frac=0.2).collect()}
    want = con.sql("""WITH o AS (SELECT *, row_number() OVER (ORDER BY t, id) - 1 AS pos, count(*) OVER () AS n FROM t)
                      SELECT avg(a) FILTER (WHERE pos >= n - floor(n * 0.2)) - avg(a) FILTER (WHERE pos < floor(n * 0.2))
                      FROM o""").fetchall()[0][0]
    assert math.isclose(got["a"].contrast, want, rel_tol=1e-9)


def test_fold_summary_and_count_matrix(spark):
    scores = spark.createDataFrame([(0, 1.0, 10.0), (1, 3.0, 20.0)], "fold int, rmse double, n double")
    got = {r.fold: r for r in stats.fold_summary(scores).collect()}
    assert got["Mean"].rmse == 2.0 and got["0"].n == 10.0
    toks = spark.createDataFrame([("g1", "C"), ("g1", "C"), ("g1", "O"), ("g2", "N"), ("g3", None)],
                                 "gid string, tok string")
    cm = {r.gid: r.asDict() for r in stats.count_matrix(toks, "gid", "tok").collect()}
    assert list(cm["g1"]) == ["gid", "C", "N", "O"]
    assert cm["g1"]["C"] == 2 and cm["g2"]["C"] == 0 and cm["g3"] == {"gid": "g3", "C": 0, "N": 0, "O": 0}


def test_first_best_head_and_unions(spark):
    # a hot key holding most rows, with ties in the ordering column broken by the next one
    data = [("hot", i % 5, i) for i in range(500)] + [("cold", 3, 9), ("cold", 1, 7), ("cold", 1, 2)]
    df = spark.createDataFrame(data, "k string, a int, b int")
    got = {r.k: (r.a, r.b) for r in rows.dedupe_first(df, ["k"], ["a", "b"]).collect()}
    assert got == {"hot": (0, 0), "cold": (1, 2)}
    trials = spark.createDataFrame([("gbt", 1, 0.5, "COMPLETE"), ("gbt", 2, 0.7, "COMPLETE"), ("gbt", 3, 0.7, "COMPLETE"),
                                    ("gbt", 4, 0.9, "FAIL"), ("rf", 1, 0.2, "COMPLETE")],
                                   "family string, number int, value double, state string")
    best = {r.family: r.number for r in rows.best_per_group(trials, "family", "value", "number").collect()}
    assert best == {"gbt": 2, "rf": 1}
    assert [r.b for r in rows.head_rows(df, [F.desc("b")], 3).collect()] == [499, 498, 497]
    assert rows.head_rows(df, ["b"], 0).count() == df.count()
    feats = spark.createDataFrame([("f1", 0.5), ("f2", 0.9), ("f3", 0.9), ("f4", 0.1)], "feature string, score double")
    assert [r.feature for r in rows.top_k(feats, "score", 2, "feature").collect()] == ["f2", "f3"]
    runs = spark.createDataFrame([(1, '{"smape": 4.0}'), (2, '{"smape": 6.0}'), (3, None)], "run int, scores string")
    assert [r.run for r in rows.accepted_runs(runs, "scores:smape", hi=5.0).collect()] == [1]
    u = rows.union_tagged({"train": df.select("k", "a"), "test": df.select("k")})
    assert u.count() == 2 * df.count() and rows.split_by_tag(u, "test").columns == ["k", "a"]
    arr = spark.createDataFrame([(["a", "b"],), (["b", None],)], "toks array<string>")
    assert sorted(r.toks for r in rows.distinct_union([arr, arr], "toks").collect()) == ["a", "b"]
