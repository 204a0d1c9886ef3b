"""Parameter search, solar repair, molecule features and key audits, against SQL, direct solutions and planted signals."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.operators.boosting import Settings, fit_boosted
from plinth.operators.models import fit_ridge_by_folds
from plinth.plans import audit, loadsearch, moleculefeatures, solar
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graph_convolutions_and_key_audit_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(audit.table_key_audit(spark, data_dir), audit.TABLE_KEY_AUDIT_SQL, data_dir)
    assert_matches_sql(moleculefeatures.molecule_graph_convolution(spark, data_dir), moleculefeatures.MOLECULE_GRAPH_CONVOLUTION_SQL, data_dir)


def test_keys_and_times_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, "no time", "2024-05-01 10:00", 5), (1, None, "x", 6), (None, "", None, 7)], "ID int, date string, ts string, id2 int")
    assert audit.audit_keys(rows, "t").head()[1:] == ("ID", "ts", 3, 1, False)
    assert audit.audit_keys(rows.select("id2", "date"), "t").head()[1:] == ("id2", None, 3, 3, True)
    assert audit.audit_keys(rows.limit(0), "t").head()[1:] == ("ID", None, 0, 0, True)


def test_renumbered_atoms_change_nothing(spark, small_dir, tmp_path):
    for name, ends in (("atoms", ["node_id"]), ("bonds", ["src", "dst"])):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.withColumns({end: 500 - F.col(end) for end in ends}).write.parquet(str(tmp_path / f"{name}.parquet"))
    before, after = ({row.graph_id: row[1:] for row in moleculefeatures.molecule_graph_convolution(spark, folder).collect()}
                     for folder in (small_dir, str(tmp_path)))
    assert before.keys() == after.keys() and all(np.allclose(before[key], after[key]) for key in before)


def direct_ridge(x, y, penalty):
    design = np.column_stack([np.ones(len(x)), x])
    shrink = np.diag([0.0, *[penalty] * x.shape[1]])
    return np.linalg.solve(design.T @ design + shrink, design.T @ y)


@pytest.mark.parametrize("noise", [0.01, 3.0, 300.0])
def test_ridge_by_folds_matches_direct_solutions(spark, noise):
    rng = np.random.default_rng(int(noise))
    x, fold = rng.normal(size=(60, 3)), rng.integers(0, 5, 60)
    y = x @ [2.0, 0.0, -1.0] + 4 + noise * rng.normal(size=60)
    rows = spark.createDataFrame([(*map(float, values), float(target), int(of)) for values, target, of in zip(x, y, fold)], "a double, b double, c double, y double, fold int")
    errors = {}
    for penalty in (0.1, 1.0, 10.0):
        left = []
        for held in range(5):
            out = fold == held
            solved = direct_ridge(x[~out], y[~out], penalty)
            left += list(y[out] - solved[0] - x[out] @ solved[1:])
        errors[penalty] = np.square(left).sum()
    penalty, intercept, weights = fit_ridge_by_folds(rows, ["a", "b", "c"], "y", "fold", [10.0, 0.1, 1.0])
    assert penalty == min(errors, key=errors.get)
    assert np.allclose([intercept, *weights], direct_ridge(x, y, penalty))


def test_residual_correction_matches_a_direct_solution(spark, sf_dir):
    rows = {row.ID: row for row in moleculefeatures.molecule_residual_correction(spark, sf_dir).collect()}
    table = moleculefeatures.with_labels(spark, sf_dir, moleculefeatures.molecule_descriptors(spark, sf_dir)).toPandas()
    assert set(rows) == set(table["ID"])
    x = table[moleculefeatures.CORRECTION_FEATURES].to_numpy(float)
    known = table["Inhibition"].notna().to_numpy()
    x = (x - x[known].mean(axis=0)) / x[known].std(axis=0)
    base = np.minimum(2.0 * table["n_atoms"], 100).to_numpy()
    solved = direct_ridge(x[known], (table["Inhibition"] - base)[known].to_numpy(float), next(iter(rows.values())).alpha)
    correction = solved[0] + x @ solved[1:]
    assert np.allclose([rows[key].correction for key in table["ID"]], correction)
    assert np.allclose([rows[key].Inhibition for key in table["ID"]], np.clip(base + correction, 0, 100))


def test_a_planted_feature_ranks_first(spark, sf_dir, tmp_path):
    atoms = spark.read.parquet(f"{sf_dir}/atoms.parquet")
    atoms.write.parquet(str(tmp_path / "atoms.parquet"))
    spark.read.parquet(f"{sf_dir}/bonds.parquet").write.parquet(str(tmp_path / "bonds.parquet"))
    nitrogen = atoms.groupBy(F.col("graph_id").alias("ID")).agg(F.count_if(F.col("element") == "N").cast("double").alias("n"))
    (spark.read.parquet(f"{sf_dir}/molecules.parquet").join(nitrogen, "ID")
     .withColumn("Inhibition", F.when(F.col("Inhibition").isNotNull(), F.col("n"))).write.parquet(str(tmp_path / "molecules.parquet")))
    rows = moleculefeatures.molecule_feature_selection_job(spark, str(tmp_path), str(tmp_path / "out")).orderBy("rank").collect()
    assert rows[0].feature == "count_N" and rows[0].selected
    assert sum(row.importance for row in rows) == pytest.approx(1)
    selected = spark.read.parquet(str(tmp_path / "out")).toPandas().set_index("ID")
    assert set(selected.columns) == {row.feature for row in rows if row.selected}
    apart = selected.corr().abs().to_numpy() - np.eye(selected.shape[1])
    assert apart.max() < 0.9


def test_boosting_on_cells_equals_boosting_on_rows():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 4, (400, 2))
    target = (codes[:, 0] > 1) * 3.0 + (codes[:, 1] == 2) + rng.normal(size=400) / 10
    cells, of = np.unique(codes, axis=0, return_inverse=True)
    settings = Settings(depth=2, learning_rate=0.3, least_rows=5)
    by_row, _ = fit_boosted(codes, [4, 4], np.ones(400), target, settings, 20)
    by_cell, _ = fit_boosted(cells, [4, 4], np.bincount(of).astype(float), np.bincount(of, target), settings, 20)
    predicted = sum(tree.predict(codes) for tree in by_cell)
    assert np.allclose(predicted, sum(tree.predict(codes) for tree in by_row))
    assert np.abs(predicted - target).mean() < 0.15
    # Validation rows that contradict the others: the first round is the best.
    trees, errors = fit_boosted(cells, [4, 4], np.bincount(of).astype(float), np.bincount(of, target), settings, 100,
                                (np.bincount(of).astype(float), -np.bincount(of, target)), patience=5)
    assert len(trees) == 1 and len(errors) == 1 + 5


def test_stored_search_is_reused_and_beats_hourly_means(spark, small_dir, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    first = sorted(loadsearch.load_parameter_search_job(spark, small_dir, store, trials=4).collect())
    types = {row.building_type for row in first}
    assert len(first) == 4 * len(types) and sum(row.best for row in first) == len(types)
    rows = loadsearch.training_readings(spark, small_dir).toPandas()
    for of_type in types:
        some, errors = rows[rows["building_type"] == of_type], []
        for fold in range(5):
            means = some[some["block"] < fold].groupby(["building_num", "h"])["y"].mean().rename("p")
            held = some[some["block"] == fold].join(means, ["building_num", "h"])
            errors.append((200 * (held["p"] - held["y"]).abs() / (held["p"].abs() + held["y"].abs() + 1e-8)).mean())
        assert min(row.smape for row in first if row.building_type == of_type) < np.mean(errors)
    models = next((tmp_path / "store").glob("*/*/*/models"))
    assert all(row.rounds >= 100 and len(json.loads(row.trees)) == row.rounds for row in spark.read.parquet(str(models)).collect())
    monkeypatch.setattr(loadsearch, "search_settings", None)
    assert sorted(loadsearch.load_parameter_search_job(spark, small_dir, store, trials=4).collect()) == first


def test_dead_sensors_influence_nothing(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/meter_readings.parquet").where("date_text < '20240705' OR date_text >= '20240830'")
    found = []
    for name, value in (("zero", 0.0), ("below", -7.0)):
        # A made-up building with a dead sensor.
        broken = table.where("building_num = 1").withColumns({
            "building_num": F.lit(99).cast("bigint"), "num_date_time": F.concat(F.lit("99_"), "date_text"), "solar": F.lit(value)})
        table.unionByName(broken).coalesce(1).write.parquet(str(tmp_path / name / "meter_readings.parquet"))
        found.append(sorted(solar.meter_solar_repair_job(spark, str(tmp_path / name), str(tmp_path / name / "out")).collect()))
    assert found[0] == found[1]
    assert all(row.solar is not None and row.solar >= 0 and 0 <= row.sunshine <= 1 for row in found[0])
    assert all(row.solar_filled for row in found[0] if row.num_date_time.startswith("99_"))
    scores = json.loads(spark.read.parquet(str(tmp_path / "zero/out/runs")).head()["scores"])
    assert scores["solar_error"] < scores["solar_mean_error"] and scores["sunshine_error"] < scores["sunshine_mean_error"]
