"""Forecast run log and the price sequence model."""

import math
import random

from pyspark.sql import functions as F

from plinth.plans import prices


def _price_rows():
    # made-up daily prices for the test: two tickers following a 40-day wave plus noise
    rng = random.Random(5)
    rows = []
    for t, (base, amp) in enumerate([(20000.0, 1500.0), (5000.0, 400.0)]):
        for d in range(900):
            day = f"{2015 + d // 240}/{1 + (d // 20) % 12:02d}/{1 + d % 20:02d}"
            wave = base + amp * math.sin(2 * math.pi * d / 40.0)
            o, c = wave + rng.gauss(0, 10), wave + rng.gauss(0, 10)
            text = [f"{v:,.1f}" for v in (o, max(o, c) + 5, min(o, c) - 5, c)]
            vol = f"{rng.randint(10000, 90000):,}"
            rows.append((f"T{t}", day, *text, vol))
    return rows


def test_sequence_model_beats_naive_on_planted_wave(spark, tmp_path):
    src = spark.createDataFrame(_price_rows(), "ticker string, Date string, Open string, High string, Low string, "
                                               "Close string, Volume string")
    data = tmp_path / "data"
    src.write.parquet(str(data / "stock_prices.parquet"))
    res = prices.price_sequence_forecast(spark, str(data), out_dir=str(tmp_path / "out"), holdout_from="2017/06/01")
    m = res.where("split = 'holdout'").agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model"),
                                           F.avg(F.abs(F.col("naive") - F.col("label"))).alias("naive"),
                                           F.count(F.lit(1)).alias("n")).first()
    assert m.n > 100
    assert m.model < 0.5 * m.naive
    assert res.where("split = 'forecast'").count() == 2 * 10
