"""Imputation operators: exact nearest neighbours against brute force, model fills by held-out error."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from plinth.operators.imputation import knn_mean_fill
from plinth.plans import survey as sv


def _brute_knn(rows, k):
    ref = [(i, np.array(f), t) for i, f, t in rows if t is not None and all(v is not None for v in f)]
    out = {}
    for i, f, t in rows:
        if t is not None:
            out[i] = t
        elif any(v is None for v in f) or not ref:
            out[i] = None
        else:
            near = sorted(ref, key=lambda r: (float(np.sqrt(((r[1] - np.array(f)) ** 2).sum())), r[0]))[:k]
            out[i] = sum(r[2] for r in near) / len(near)
    return out


def test_knn_fill_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for n in range(300):
        f = (float(rng.randint(0, 12)), float(rng.randint(0, 15)), float(rng.randint(0, 4)))
        rows.append((f"m{n:04d}", f, None if rng.random() < 0.2 else rng.uniform(1, 9)))
    # a hot feature vector shared by many rows, a far outlier and rows with a null feature
    rows += [(f"h{n:04d}", (3.0, 3.0, 1.0), float(n)) for n in range(60)]
    rows += [("far", (500.0, -40.0, 9.0), None), ("nul", (None, 1.0, 1.0), None), ("nul2", (2.0, 2.0, None), 4.0)]
    df = spark.createDataFrame([(i, *f, t) for i, f, t in rows], "id string, a double, b double, c double, t double")
    got = {r.id: r for r in knn_mean_fill(df, "id", ["a", "b", "c"], "t", k=5).collect()}
    want = _brute_knn(rows, 5)
    assert set(got) == set(want)
    for i, v in want.items():
        if v is None:
            assert got[i].t is None, i
        else:
            assert math.isclose(got[i].t, v, rel_tol=1e-9), (i, got[i].t, v)
    assert got["far"].imputed and got["far"].n_neighbours == 5
    given = {i for i, _, t in rows if t is not None}
    assert all(not got[i].imputed for i in given)


def test_knn_fill_with_fewer_rows_than_k(spark):
    df = spark.createDataFrame([("a", 0.0, 1.0), ("b", 5.0, 3.0), ("c", 1.0, None)], "id string, x double, t double")
    got = {r.id: r for r in knn_mean_fill(df, "id", ["x"], "t", k=5).collect()}
    assert got["c"].t == 2.0 and got["c"].n_neighbours == 2


def _survey_rows(n, seed):
    # made-up respondents for the test: working hours and stress follow planted rules
    rng = random.Random(seed)
    acts, smokes = ["light", "moderate", "intense"], ["non-smoker", "ex-smoker", "current-smoker"]
    rows = []
    for i in range(n):
        age = rng.randint(20, 70)
        act = rng.choice(acts)
        work = min(12.0, max(0.0, 2.0 + 0.12 * age + (2.0 if act == "intense" else 0.0) + rng.gauss(0, 0.5)))
        glucose = rng.uniform(70, 160)
        stress = min(1.0, max(0.0, 0.1 + 0.004 * (glucose - 70) + 0.03 * work + rng.gauss(0, 0.03)))
        rows.append((f"R{i:05d}", rng.choice("MF"), age, rng.uniform(150, 190), rng.uniform(45, 100),
                     rng.uniform(150, 250), glucose, rng.uniform(0.5, 1.5), rng.randint(100, 170), rng.randint(60, 110),
                     act, rng.choice(smokes), "normal", None, work, None if i % 4 == 0 else stress))
    return rows


SURVEY_SCHEMA = ("ID string, gender string, age int, height double, weight double, cholesterol double, "
                 "glucose double, bone_density double, systolic_blood_pressure int, diastolic_blood_pressure int, "
                 "activity string, smoke_status string, sleep_pattern string, edu_level string, "
                 "mean_working double, stress_score double")


def test_model_impute_beats_training_mean_on_hidden_values(spark):
    s = spark.createDataFrame(_survey_rows(600, 1), SURVEY_SCHEMA)
    hidden = s.withColumn("_hide", F.rand(3) < 0.25)
    masked = hidden.withColumn("mean_working", F.when(F.col("_hide"), F.lit(None)).otherwise(F.col("mean_working")))
    filled = sv.impute_mean_working(masked.drop("_hide")).select("ID", F.col("mean_working").alias("p"))
    truth = hidden.where("_hide").select("ID", "mean_working")
    mean = hidden.where("NOT _hide").agg(F.avg("mean_working")).first()[0]
    r = truth.join(filled, "ID").agg(F.avg(F.abs(F.col("p") - F.col("mean_working"))).alias("model"),
                                     F.avg(F.abs(F.lit(mean) - F.col("mean_working"))).alias("mean"),
                                     F.min("p").alias("lo"), F.max("p").alias("hi")).first()
    assert r.model < r.mean
    assert 0.0 <= r.lo and r.hi <= 12.0
    kept = masked.where("mean_working IS NOT NULL").select("ID", "mean_working").join(filled, "ID")
    assert kept.where(F.col("p") != F.col("mean_working")).count() == 0


def test_survey_model_impute_keeps_answers(spark, sf_dir):
    got = sv.survey_model_impute(spark, sf_dir)
    raw = spark.read.parquet(f"{sf_dir}/health_survey.parquet")
    assert got.count() == raw.count() == got.select("ID").distinct().count()
    j = raw.select("ID", F.col("mean_working").alias("m")).join(got, "ID")
    assert j.where(F.col("m").isNotNull() & (F.col("m") != F.col("mean_working"))).count() == 0
    assert j.where(F.col("mean_working").isNull() | (F.col("mean_working") < 0) | (F.col("mean_working") > 12)).count() == 0


def test_stress_stack_law_on_planted_signal(spark, tmp_path):
    s = spark.createDataFrame(_survey_rows(500, 2), SURVEY_SCHEMA)
    preds, mae = sv.stacked_stress(sv.stress_features(s), str(tmp_path / "stress"))
    assert mae["oof_mae_stack"] < mae["oof_mae_mean"]
    best = min(mae[f"oof_mae_{m}"] for m in sv.STRESS_LEARNERS)
    assert mae["oof_mae_stack"] <= best + 0.005
    test_ids = {r.ID for r in s.where("stress_score IS NULL").collect()}
    stack = preds.where("model = 'stack' AND fold IS NULL").collect()
    assert {r.ID for r in stack} == test_ids
