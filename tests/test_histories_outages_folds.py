"""Browsing-history features, outages, daily loads and leak-free folds against SQL and small cases."""

import shutil

import pytest
from pyspark.sql import functions as F

from plinth.plans import histories, moleculefolds, outages
from plinth.streaming import dailyload
from tests.oracle import assert_matches_sql

CASES = [
    (histories.click_history_features_job, histories.CLICK_HISTORY_FEATURES_SQL),
    (outages.meter_outage_detection_job, outages.METER_OUTAGE_DETECTION_SQL),
    (dailyload.meter_daily_load_stream, dailyload.METER_DAILY_LOAD_SQL),
    (moleculefolds.molecule_leak_free_folds, moleculefolds.MOLECULE_LEAK_FREE_FOLDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_matches_sql(query(spark, sf_dir), sql, sf_dir)


def test_own_label_never_shows_in_history_features(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/impressions.parquet").limit(300)
    found = []
    for name, clicked in (("as_is", F.col("clicked")), ("one_switched", F.when(F.col("ID") == table.where("clicked IS NOT NULL").agg(
            F.min("ID")).first()[0], 1 - F.col("clicked")).otherwise(F.col("clicked")).cast("tinyint"))):
        table.withColumn("clicked", clicked).write.parquet(str(tmp_path / name / "impressions.parquet"))
        found.append(histories.click_history_features_job(spark, str(tmp_path / name), str(tmp_path / f"{name}_out")))
    switched = table.where("clicked IS NOT NULL").agg(F.min("ID")).first()[0]
    assert found[0].where(F.col("ID") == switched).collect() == found[1].where(F.col("ID") == switched).collect()
    rates = spark.read.parquet(str(tmp_path / "as_is_out" / "token_rates"))
    assert rates.where("token IS NULL").count() == 1 and rates.where("rate IS NULL OR rate < 0 OR rate > 1").count() == 0


def test_history_features_of_odd_rows(spark, tmp_path):
    rows = [("a", None, None), ("b", 1, ""), ("b", 1, ""), ("c", 0, " 7 ,7,, 8"), ("c", 0, " 7 ,7,, 8")]
    for name, data in (("rows", rows), ("empty", [])):
        spark.createDataFrame(data, "ID string, clicked tinyint, seq string").write.parquet(
            str(tmp_path / name / "impressions.parquet"))
    got = sorted(tuple(r)[:4] for r in histories.click_history_features_job(spark, str(tmp_path / "rows"), str(tmp_path / "o1")).collect())
    assert got == [("a", 0, 0, None), ("b", 0, 0, None), ("b", 0, 0, None), ("c", 3, 2, "8"), ("c", 3, 2, "8")]
    assert histories.click_history_features_job(spark, str(tmp_path / "empty"), str(tmp_path / "o2")).count() == 0


def test_outages_end_at_live_hours_only(spark):
    # Loads by hour: an unknown hour does not end an outage, a live one does, and copies count once.
    loads = [0.0, 5.0, 0.0, None, 0.0, 0.0, 3.0, 0.0]
    rows = spark.createDataFrame([(1, hour, load) for hour, load in enumerate(loads)] + [(1, 2, 0.0), (1, 6, 0.0)],
                                 "building_num bigint, hour int, load double")
    at = F.timestamp_seconds(F.lit(1_720_000_800) + F.col("hour") * 3600).cast("timestamp_ntz")
    windows = rows.where("hour = 4").limit(1).select("building_num", at.alias("start_ts"), at.alias("end_ts"))
    got = outages.find_outages(rows.withColumn("ts", at), windows).orderBy("start_ts").collect()
    assert [(r.n_hours, r.listed) for r in got] == [(1, False), (3, True), (1, False)]


def test_unlisted_outages_become_windows(spark, sf_dir, tmp_path):
    found = outages.meter_outage_detection_job(spark, sf_dir, str(tmp_path / "out"))
    given = spark.read.parquet(f"{sf_dir}/outage_windows.parquet")
    new = spark.read.parquet(str(tmp_path / "out" / "outage_windows.parquet"))
    assert new.schema.simpleString() == given.schema.simpleString()
    assert new.count() == found.where("NOT listed").count()
    assert given.select("window_id").unionByName(new.select("window_id")).distinct().count() == given.count() + new.count()


def test_daily_load_takes_late_readings(spark, small_dir, tmp_path):
    readings = spark.read.parquet(f"{small_dir}/meter_readings.parquet")
    source, out = tmp_path / "src", str(tmp_path / "out")
    late = F.col("date_text").endswith("13")
    readings.where(~late).write.parquet(str(source / "meter_readings.parquet"))
    first = dailyload.meter_daily_load_stream(spark, str(source), out)
    assert first.where("complete").count() == 0
    readings.where(late).unionByName(readings.limit(50)).write.mode("append").parquet(str(source / "meter_readings.parquet"))
    again = dailyload.meter_daily_load_stream(spark, str(source), out)
    assert again.where("complete").count() > 0
    assert_matches_sql(again, dailyload.METER_DAILY_LOAD_SQL, small_dir)


def _planted(spark, sf_dir, folder, label):
    folder.mkdir()
    for name in ("atoms", "bonds"):
        shutil.copy(f"{sf_dir}/{name}.parquet", folder / f"{name}.parquet")
    sizes = spark.read.parquet(f"{sf_dir}/atoms.parquet").groupBy(F.col("graph_id").alias("ID")).agg(F.count("*").alias("n_atoms"))
    molecules = spark.read.parquet(f"{sf_dir}/molecules.parquet").join(sizes, "ID", "left")
    molecules.withColumn("Inhibition", F.when(F.col("Inhibition").isNotNull(), label).cast("double")).drop("n_atoms").write.parquet(
        str(folder / "molecules.parquet"))
    out = str(folder / "out")
    ranking = {r.learner: r for r in moleculefolds.molecule_model_comparison_job(spark, str(folder), out).collect()}
    return ranking, out


def test_comparison_finds_the_right_kind_of_model(spark, sf_dir, tmp_path):
    straight, out = _planted(spark, sf_dir, tmp_path / "straight", F.col("n_atoms"))
    assert straight["linear"].r2 > 0.99 and straight["linear"].chosen
    assert sorted(r.rank for r in straight.values()) == [1, 2, 3, 4, 5]
    assert spark.read.parquet(f"{out}/held_out").count() == straight["linear"].n
    assert spark.read.parquet(f"{out}/predictions").where("Inhibition IS NULL").count() == 0
    step, _ = _planted(spark, sf_dir, tmp_path / "step", F.when(F.col("n_atoms") > 24, 100).otherwise(0))
    assert step["forest"].r2 > step["linear"].r2
