"""Daily stock-price jobs: number parsing, split adjustment, gap filling, windows and scaling.

``stock_prices`` holds one row per (ticker, Date); numbers arrive as text with thousands
commas and Dates as ``yyyy/MM/dd`` (which sorts correctly as text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.functions.numeric import number_from_text
from plinth.operators.timeseries import interpolate_by_position, sliding_windows
from plinth.session import output_dir, require_checkpoint_dir
from plinth.sources.tables import read_table

PRICE_COLS = ["Open", "High", "Low", "Close"]
OHLCV = [*PRICE_COLS, "Volume"]


def parsed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "stock_prices", ["ticker", "Date", *OHLCV])
    return df.select("ticker", "Date", *[number_from_text(F.col(c)).alias(c) for c in OHLCV])


def price_parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-grouped number text to doubles (bad or null text gives null)."""
    return parsed_prices(spark, data_dir)


def _parse_sql(c: str) -> str:
    return f"try_cast(replace(trim({c}), ',', '') AS DOUBLE)"


PRICE_PARSE_NUMBERS_SQL = "SELECT ticker, Date, " + ", ".join(
    f"{_parse_sql(c)} AS {c}" for c in OHLCV) + " FROM stock_prices"


def adjust_for_split(df: DataFrame, ticker: str, split_date, ratio: float) -> DataFrame:
    """Before the split date, divide the ticker's prices by ``ratio`` and multiply volume by it."""
    before = (F.col("ticker") == F.lit(ticker)) & (F.col("Date") < split_date)
    return df.withColumns({**{c: F.when(before, F.col(c) / ratio).otherwise(F.col(c)) for c in PRICE_COLS},
                           "Volume": F.when(before, F.col("Volume") * ratio).otherwise(F.col("Volume"))})


def detect_split_date(df: DataFrame, ticker: str, jump: float = 20.0) -> DataFrame:
    """One-row table with the first Date whose previous trading day's Close exceeds ``jump`` times its own."""
    w = Window.partitionBy("ticker").orderBy("Date")
    t = df.where(F.col("ticker") == ticker).withColumn("_prev", F.lag("Close").over(w))
    return t.where(F.col("_prev") > F.col("Close") * jump).agg(F.min("Date").alias("split_date"))


def price_split_adjust(spark: SparkSession, data_dir: str, ratio: float = 50.0) -> DataFrame:
    """Make the smallest ticker's history comparable across its split."""
    df = parsed_prices(spark, data_dir)
    ticker = df.agg(F.min("ticker")).first()[0]
    split = detect_split_date(df, ticker)
    j = df.crossJoin(F.broadcast(split))
    return adjust_for_split(j, ticker, F.col("split_date"), ratio).drop("split_date")


PRICE_SPLIT_ADJUST_SQL = f"""
WITH p AS (SELECT ticker, Date, {", ".join(f"{_parse_sql(c)} AS {c}" for c in OHLCV)} FROM stock_prices),
t AS (SELECT min(ticker) AS t FROM p),
l AS (SELECT Date, Close, lag(Close) OVER (ORDER BY Date) AS prev FROM p WHERE ticker = (SELECT t FROM t)),
s AS (SELECT min(Date) AS d FROM l WHERE prev > Close * 20)
SELECT ticker, Date,
       {", ".join(f"CASE WHEN ticker = (SELECT t FROM t) AND Date < (SELECT d FROM s) THEN {c} / 50 ELSE {c} END AS {c}"
                  for c in PRICE_COLS)},
       CASE WHEN ticker = (SELECT t FROM t) AND Date < (SELECT d FROM s) THEN Volume * 50 ELSE Volume END AS Volume
FROM p
"""


def fill_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Blank all ``cols`` of a row when any is null, then fill by position per ticker (forward edge)."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    blank = df.withColumns({c: F.when(~any_null, F.col(c)) for c in cols})
    # Dates are 'yyyy/MM/dd' text, so the year prefix rises with the series order.
    return interpolate_by_position(blank, ["ticker"], ["Date"], cols, edges="forward", chunk=F.substring("Date", 1, 4))


def price_fill_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with any missing price are blanked and refilled linearly by position within each ticker."""
    return fill_incomplete(parsed_prices(spark, data_dir), OHLCV).select("ticker", "Date", *OHLCV)


def _fill_sql() -> str:
    blank = " OR ".join(f"{c} IS NULL" for c in OHLCV)
    wins, parts = [], []
    for c in OHLCV:
        wins.append(f"""
  last({c} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_{c},
  last(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_{c},
  first({c} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY Date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_{c},
  first(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY Date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np_{c}""")
        parts.append(f"""
  CASE WHEN {c} IS NOT NULL THEN {c}
       WHEN pv_{c} IS NOT NULL AND nv_{c} IS NOT NULL THEN pv_{c} + (nv_{c} - pv_{c}) * (pos - pp_{c})::DOUBLE / (np_{c} - pp_{c})
       ELSE pv_{c} END AS {c}""")
    return f"""
WITH p AS (SELECT ticker, Date, {", ".join(f"{_parse_sql(c)} AS {c}" for c in OHLCV)} FROM stock_prices),
b AS (SELECT ticker, Date, {", ".join(f"CASE WHEN {blank} THEN NULL ELSE {c} END AS {c}" for c in OHLCV)} FROM p),
q AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY Date) AS pos FROM b),
w AS (SELECT *, {",".join(wins)} FROM q)
SELECT ticker, Date, {",".join(parts)} FROM w
"""


PRICE_FILL_INCOMPLETE_SQL = _fill_sql()


def price_sliding_windows(spark: SparkSession, data_dir: str, size: int = 5, horizon: int = 10) -> DataFrame:
    """Full windows of closing prices per ticker, labelled with the Open ``horizon`` rows after the newest day."""
    df = parsed_prices(spark, data_dir).withColumn("end_date", F.col("Date"))
    w = sliding_windows(df, ["ticker"], ["Date"], "Close", "Open", size, horizon, end_col="end_date",
                        chunk=F.substring("Date", 1, 4))
    return w.select("ticker", "end_date", F.col("window").alias("closes"), "label")


PRICE_SLIDING_WINDOWS_SQL = f"""
WITH p AS (SELECT ticker, Date, {_parse_sql('Open')} AS Open, {_parse_sql('Close')} AS Close FROM stock_prices),
q AS (
  SELECT ticker, Date AS end_date,
         [lag(Close, 4) OVER w, lag(Close, 3) OVER w, lag(Close, 2) OVER w, lag(Close, 1) OVER w, Close] AS closes,
         lead(Open, 10) OVER w AS label, row_number() OVER w AS pos, count(*) OVER (PARTITION BY ticker) AS n
  FROM p WINDOW w AS (PARTITION BY ticker ORDER BY Date))
SELECT ticker, end_date, closes, label FROM q WHERE pos >= 5 AND pos + 10 <= n
"""


def price_standard_scale(spark: SparkSession, data_dir: str, fit_before: str = "2020/01/01") -> DataFrame:
    """Per-ticker z-scores of Close and Volume with statistics from rows before ``fit_before``."""
    from plinth.operators.encoding import apply_standard_scale, fit_standard_scale
    df = parsed_prices(spark, data_dir)
    stats = fit_standard_scale(df.where(F.col("Date") < fit_before), ["Close", "Volume"], by=["ticker"])
    z = apply_standard_scale(df, stats, ["Close", "Volume"], by=["ticker"])
    return z.select("ticker", "Date", F.col("Close_z").alias("close_z"), F.col("Volume_z").alias("volume_z"))


PRICE_STANDARD_SCALE_SQL = f"""
WITH p AS (SELECT ticker, Date, {_parse_sql('Close')} AS Close, {_parse_sql('Volume')} AS Volume FROM stock_prices),
s AS (SELECT ticker, avg(Close) AS mc, stddev_pop(Close) AS sc, avg(Volume) AS mv, stddev_pop(Volume) AS sv
      FROM p WHERE Date < '2020/01/01' GROUP BY ticker)
SELECT p.ticker, p.Date,
       (Close - mc) / CASE WHEN sc IS NULL OR sc = 0 THEN 1 ELSE sc END AS close_z,
       (Volume - mv) / CASE WHEN sv IS NULL OR sv = 0 THEN 1 ELSE sv END AS volume_z
FROM p LEFT JOIN s USING (ticker)
"""


def price_window_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, ratio: float = 50.0,
                     size: int = 5, horizon: int = 10) -> DataFrame:
    """Parse, adjust the split, fill incomplete rows, build labelled windows per ticker and write them.

    Every ticker's split is detected (a Close drop of over 20 times from one trading day to
    the next) and adjusted; windows carry Open, High, Low, Close and Volume of the last
    ``size`` rows, oldest first, and the Open ``horizon`` rows ahead as the label.
    """
    w = Window.partitionBy("ticker").orderBy("Date")
    filled = clean_prices(parsed_prices(spark, data_dir), ratio)
    lags = {f"{c}_{k}": F.lag(c, size - 1 - k).over(w) for c in OHLCV for k in range(size)}
    out = filled.select("ticker", F.col("Date").alias("end_date"), *[v.alias(k) for k, v in lags.items()],
                        F.lead("Open", horizon).over(w).alias("label"),
                        F.row_number().over(w).alias("_pos"), F.count(F.lit(1)).over(Window.partitionBy("ticker")).alias("_n"))
    out = out.where((F.col("_pos") >= size) & (F.col("_pos") + horizon <= F.col("_n"))).drop("_pos", "_n")
    res = out.select("ticker", "end_date", *[F.array(*[F.col(f"{c}_{k}") for k in range(size)]).alias(c.lower())
                                           for c in OHLCV], "label")
    path = out_dir or output_dir(spark, "price_window_job")
    res.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_prices(df: DataFrame, ratio: float = 50.0, jump: float = 20.0) -> DataFrame:
    """Adjust every ticker's split (a Close drop of over ``jump`` times between trading days) and fill gaps."""
    w = Window.partitionBy("ticker").orderBy("Date")
    splits = (df.withColumn("_prev", F.lag("Close").over(w)).where(F.col("_prev") > F.col("Close") * jump)
              .groupBy("ticker").agg(F.min("Date").alias("_split")))
    adj = df.join(splits, "ticker", "left")
    before = F.col("_split").isNotNull() & (F.col("Date") < F.col("_split"))
    adj = adj.withColumns({**{c: F.when(before, F.col(c) / ratio).otherwise(F.col(c)) for c in PRICE_COLS},
                           "Volume": F.when(before, F.col("Volume") * ratio).otherwise(F.col("Volume"))}).drop("_split")
    return fill_incomplete(adj, OHLCV)


# Lagged inputs of the sequence model: scaled OHLCV of the ticker and the scaled Close of its partner series.
SEQUENCE_INPUTS = [*OHLCV, "partner_close"]


def paired_windows(prices: DataFrame, size: int = 5, horizon: int = 10,
                   fit_before: str = "2020/01/01") -> tuple[DataFrame, DataFrame]:
    """Scaled, paired windows per ticker and the scaling statistics.

    Each ticker's OHLCV are standardised with population statistics of its rows before
    ``fit_before``. The partner series of a ticker on a date is the mean scaled Close of all
    other tickers that traded that day (with two tickers: the other one); it comes from one
    per-date aggregate joined back, not from pairing rows. Windows hold the last ``size`` days
    of every input, oldest first, and ``label_z`` is the scaled Open ``horizon`` rows ahead.
    """
    from plinth.operators.encoding import apply_standard_scale, fit_standard_scale
    stats = fit_standard_scale(prices.where(F.col("Date") < fit_before), OHLCV, by=["ticker"])
    z = apply_standard_scale(prices, stats, OHLCV, by=["ticker"]).select(
        "ticker", "Date", F.col("Open").alias("open_raw"), *[F.col(f"{c}_z").alias(c) for c in OHLCV])
    day = z.groupBy("Date").agg(F.sum("Close").alias("_sc"), F.count("Close").alias("_nc"))
    z = z.join(day, "Date").withColumn(
        "partner_close", F.when(F.col("_nc") > F.when(F.col("Close").isNull(), 0).otherwise(1),
                                (F.col("_sc") - F.coalesce(F.col("Close"), F.lit(0.0)))
                                / (F.col("_nc") - F.when(F.col("Close").isNull(), 0).otherwise(1)))).drop("_sc", "_nc")
    w = Window.partitionBy("ticker").orderBy("Date")
    lags = [F.lag(c, size - 1 - k).over(w).alias(f"{c}_{k}") for c in SEQUENCE_INPUTS for k in range(size)]
    out = z.select("ticker", F.col("Date").alias("end_date"), "open_raw", *lags,
                   F.lead("Open", horizon).over(w).alias("label_z"),
                   F.lead("open_raw", horizon).over(w).alias("label"),
                   F.row_number().over(w).alias("_pos"))
    return out.where(F.col("_pos") >= size).drop("_pos"), stats


def price_sequence_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 5,
                            horizon: int = 10, holdout_from: str = "2024/01/01", alpha: float = 1.0,
                            ratio: float = 50.0) -> DataFrame:
    """Fit a linear autoregressive sequence model on paired windows and predict the Open ``horizon`` days ahead.

    The model is a ridge regression over every lagged input (one distributed Gram-sum
    aggregate, then a small solve), trained on windows ending before ``holdout_from`` and
    scored on the later ones against the naive forecast (the window's last Open). Windows
    at the end of each series, whose target day has not come yet, are forecast as well.
    Returns ``(ticker, end_date, split, label, prediction, naive)`` and logs the holdout MAE.
    """
    from plinth.operators.models import fit_ridge, predict_ridge
    from plinth.sources.files import append_run_metrics
    out = out_dir or output_dir(spark, "price_sequence_forecast")
    wins, stats = paired_windows(clean_prices(parsed_prices(spark, data_dir), ratio), size, horizon)
    feats = [f"{c}_{k}" for c in SEQUENCE_INPUTS for k in range(size)]
    complete = F.lit(True)
    for f in feats:
        complete = complete & F.col(f).isNotNull()
    wins = wins.where(complete)
    split = (F.when(F.col("label").isNull(), "forecast").when(F.col("end_date") < holdout_from, "train")
             .otherwise("holdout"))
    require_checkpoint_dir(spark)
    # The fit, the scoring and the write all read the windows; build them once.
    wins = wins.withColumn("split", split).checkpoint()
    model = fit_ridge(wins.where(F.col("split") == "train"), feats, "label_z", alpha)
    sd = F.col("Open__sd")
    scale = stats.select("ticker", F.col("Open__mu").alias("_m"),
                         F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd).alias("_s"))
    scored = predict_ridge(wins, model, "_pz").join(scale, "ticker")
    res = scored.select("ticker", "end_date", "split", "label",
                        (F.col("_pz") * F.col("_s") + F.col("_m")).alias("prediction"),
                        F.col("open_raw").alias("naive"))
    res.write.mode("overwrite").parquet(f"{out}/predictions")
    res = spark.read.parquet(f"{out}/predictions")
    m = res.where(F.col("split") == "holdout").agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("holdout_mae"),
        F.avg(F.abs(F.col("naive") - F.col("label"))).alias("naive_mae")).first().asDict()
    append_run_metrics(spark, f"{out}/runs", "price_sequence_forecast", 0,
                       {"size": size, "horizon": horizon, "alpha": alpha, "holdout_from": holdout_from}, m)
    return res
