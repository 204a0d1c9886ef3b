"""Restartable streaming jobs: exactly-once results across reruns."""

import shutil

import pytest
from pyspark.sql import functions as F

from plinth.streaming.scoring import impression_scoring_stream
from plinth.streaming.upsert import meter_late_upsert, merge_into


def test_scoring_stream_is_exactly_once_across_restarts(spark, sf_dir, tmp_path):
    out = str(tmp_path / "stream")
    first = impression_scoring_stream(spark, sf_dir, out_dir=out).collect()
    again = impression_scoring_stream(spark, sf_dir, out_dir=out).collect()
    unl = spark.read.parquet(f"{sf_dir}/impressions.parquet").where("clicked IS NULL").count()
    assert len(first) == unl == len({r.ID for r in first})
    assert sorted(first) == sorted(again)
    assert all(0.0 <= r.prob <= 1.0 for r in first)


def test_upsert_leaves_one_row_per_key_and_is_idempotent(spark, small_dir, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    # deliveries: the table itself, later the same table again (a full repeat)
    shutil.copy(f"{small_dir}/meter_readings.parquet", src / "meter_readings.parquet")
    out = str(tmp_path / "upsert")
    got = meter_late_upsert(spark, str(src), out_dir=out)
    want = spark.read.parquet(f"{small_dir}/meter_readings.parquet").dropDuplicates()
    assert got.count() == want.count() == want.select("building_num", "date_text").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    shutil.copy(f"{small_dir}/meter_readings.parquet", src / "meter_readings_2.parquet")
    again = meter_late_upsert(spark, str(src), out_dir=out)
    assert again.count() == want.count()
    assert again.exceptAll(want).count() == 0


def test_folder_tables_and_new_files(spark, small_dir, tmp_path):
    readings = spark.read.parquet(f"{small_dir}/meter_readings.parquet").dropDuplicates()
    table, out = str(tmp_path / "src" / "meter_readings.parquet"), str(tmp_path / "out")
    first = readings.where("building_num % 2 = 0")
    first.repartition(3).write.parquet(table)
    got = meter_late_upsert(spark, str(tmp_path / "src"), out_dir=out)
    assert got.count() == first.count() > 0
    # A later delivery with a made-up unreadable date joins the rest.
    odd = readings.limit(1).withColumn("date_text", F.lit("no date"))
    readings.unionByName(odd).write.mode("append").parquet(table)
    again = meter_late_upsert(spark, str(tmp_path / "src"), out_dir=out)
    assert again.exceptAll(readings.unionByName(odd)).count() == 0
    assert again.count() == readings.count() + 1


def test_newest_delivery_wins_and_an_unreadable_target_is_an_error(spark, tmp_path):
    target = str(tmp_path / "table")
    for value in (1, 2):
        batch = spark.createDataFrame([("k", "20240601", value - 1, 1), ("k", "20240601", value, 2)], "key string, day string, v int, seq int")
        merge_into(spark, batch, target, ["key"], "day", "seq")
        assert [r.v for r in spark.read.parquet(target).collect()] == [value]
    broken = tmp_path / "broken" / "day=20240601"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        merge_into(spark, batch, str(tmp_path / "broken"), ["key"], "day", "seq")
    assert (broken / "part-0.parquet").exists()


def test_scoring_keeps_its_state_when_new_labels_arrive(spark, small_dir, tmp_path):
    table, out = str(tmp_path / "src" / "impressions.parquet"), str(tmp_path / "out")
    rows = spark.read.parquet(f"{small_dir}/impressions.parquet")
    rows.where("ID < 'TRAIN_0000500' OR clicked IS NULL").repartition(2).write.parquet(table)
    first = {r.ID: r.prob for r in impression_scoring_stream(spark, str(tmp_path / "src"), out_dir=out).collect()}
    late = rows.where("clicked IS NULL").limit(5).withColumn("ID", F.concat(F.lit("late"), "ID"))
    late.unionByName(rows.where("clicked IS NOT NULL").withColumn("inventory_id", F.lit("I000"))).write.mode("append").parquet(table)
    again = {r.ID: r.prob for r in impression_scoring_stream(spark, str(tmp_path / "src"), out_dir=out).collect()}
    assert len(again) == len(first) + 5
    assert all(again[i] == p for i, p in first.items())
    # A late row has the features of an earlier one, and so its probability.
    assert all(abs(p - first[i.removeprefix("late")]) < 1e-12 for i, p in again.items() if i.startswith("late"))
