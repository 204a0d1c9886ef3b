"""Model jobs on the click log: quality laws and output shape."""

from pyspark.sql import functions as F

from plinth.plans import clicks as c


def test_click_model_job_scores_unlabelled_rows(spark, sf_dir, tmp_path):
    out = c.click_model_job(spark, sf_dir, out_dir=str(tmp_path / "job"), max_iter=15)
    unl = spark.read.parquet(f"{sf_dir}/impressions.parquet").where("clicked IS NULL")
    got = out.collect()
    assert len(got) == unl.count()
    assert len({r.ID for r in got}) == len(got)
    assert all(r.clicked is not None and 0.0 <= r.clicked <= 1.0 for r in got)
    runs = spark.read.parquet(str(tmp_path / "job" / "runs")).first()
    import json
    scores = json.loads(runs.scores)
    assert scores["valid_score"] > scores["baseline_score"]
    assert spark.read.option("header", True).csv(str(tmp_path / "job" / "predictions")).count() == len(got)


def _planted_impressions(n, seed):
    # made-up impressions for the test: clicks depend on feat_1 and the inventory slot
    import random
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        f1 = rng.expovariate(1.0)
        slot = rng.choice(["I001", "I002", "I036"])
        p = 0.5 if (f1 > 1.5 or slot == "I036") else 0.03
        clicked = None if i % 7 == 0 else int(rng.random() < p)
        feats = [f1] + [rng.gauss(0, 1) for _ in range(11)]
        rows.append((f"ID{i:06d}", clicked, rng.choice(["1", "2", None]), str(rng.randint(1, 8)), slot,
                     str(rng.randint(1, 7)), f"{rng.randint(0, 23):02d}", "1,2,3", *feats, rng.random() < 0.3))
    return rows


def test_click_model_learns_planted_signal(spark, tmp_path):
    import json
    schema = ("ID string, clicked tinyint, gender string, age_group string, inventory_id string, day_of_week string, "
              "hour string, seq string, " + ", ".join(f"feat_{i} float" for i in range(1, 13)) + ", is_new_user boolean")
    data = tmp_path / "data"
    spark.createDataFrame(_planted_impressions(3000, 11), schema).write.parquet(str(data / "impressions.parquet"))
    c.click_model_job(spark, str(data), out_dir=str(tmp_path / "job"), max_iter=15).count()
    scores = json.loads(spark.read.parquet(str(tmp_path / "job" / "runs")).first().scores)
    assert scores["valid_auc"] > 0.75
    assert scores["valid_score"] > scores["baseline_score"]


def test_feature_importance_sums_to_one(spark, sf_dir):
    imp = c.click_feature_importance(spark, sf_dir, max_iter=10).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    ranks = sorted(r.rank for r in imp)
    assert ranks == list(range(1, len(imp) + 1))
    f10 = [r for r in imp if r.feature == "feat_10"][0]
    assert f10.importance == 0.0
    assert f10.rank == max(r.rank for r in imp if r.importance == 0.0) or f10.importance == min(r.importance for r in imp)
