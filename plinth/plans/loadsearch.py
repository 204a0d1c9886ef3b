"""Search the settings of boosted load models for each type of building.

A model explains by how much the log of the load differs from its building's mean at that hour of day. Its features are
few and coded (hour, weekday, day off, temperature, humidity, rain), so Spark sums all readings into cells and each task
fits settings on the cells of one building type and fold. The readings themselves only meet the predictions once, to
score them. A finished search is stored and found again by its target, features, input and seed.
"""

from __future__ import annotations

import json
import random
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators.boosting import Settings, fit_boosted
from plinth.operators.metrics import smape_terms
from plinth.operators.tuning import feature_key
from plinth.plans.loadjobs import calendar_weather, clean_readings
from plinth.session import output_dir, require_checkpoint_dir
from plinth.sources.files import path_exists
from plinth.sources.tables import read_table

TARGET = "log_load"
FOLDS = 5
LEAST_ROWS = 50
MOST_ROUNDS, LEAST_REFIT_ROUNDS = 300, 100
TRIALS_PER_TASK = 5
# Features with their number of codes.
FEATURES = {"hour": 24, "weekday": 7, "day_off": 2, "temperature": 15, "humidity": 5, "rain": 2}
SPACE = {"depth": [2, 3, 4, 5, 6], "learning_rate": [0.03, 0.05, 0.1, 0.2], "penalty": [0.1, 1.0, 10.0],
         "least_rows": [5, 20, 60], "feature_share": [0.5, 0.7, 1.0]}


def draw_settings(trials: int, seed: int) -> list[Settings]:
    """Settings drawn at random from SPACE; the same ones for the same seed."""
    rng = random.Random(seed)
    return [Settings(**{name: rng.choice(values) for name, values in SPACE.items()}) for _ in range(trials)]


def _step(value: Column, start: float, width: float, codes: int) -> Column:
    """Code of the step of this width that a value lies in; missing values count as 0."""
    at = F.floor((F.coalesce(value, F.lit(0.0)) - start) / width)
    return F.greatest(F.lit(0), F.least(at, F.lit(codes - 1)))


def training_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled readings with building type, cell of coded features, and the block of hours that a fold validates.

    Of a type's n distinct hours, the last FOLDS blocks of n / (FOLDS + 1) hours validate in turn; earlier ones are block -1.
    """
    rows = calendar_weather(clean_readings(spark, data_dir), read_table(spark, data_dir, "buildings")).where(
        F.col("power_consumption").isNotNull() & F.col("btype").isNotNull())
    codes = {"hour": F.col("h"), "weekday": F.col("wd"), "day_off": F.col("hol"),
             "temperature": _step(F.col("temperature"), -10, 4, FEATURES["temperature"]),
             "humidity": _step(F.col("humidity"), 0, 20, FEATURES["humidity"]), "rain": (F.col("precipitation") > 0).cast("int")}
    cell = F.lit(0)
    for name, size in FEATURES.items():
        cell = cell * size + codes[name]
    rows = rows.select(F.col("btype").alias("building_type"), "building_num", "h", "ts", F.col("power_consumption").alias("y"),
                       F.log1p(F.greatest("power_consumption", F.lit(0.0))).alias("target"), cell.cast("int").alias("cell"))
    hours = rows.groupBy("building_type", "ts").agg(F.count(F.lit(1)).alias("rows"))
    of_type = Window.partitionBy("building_type")
    from_end = F.row_number().over(of_type.orderBy(F.desc("ts"))) - 1
    length = F.floor(F.count(F.lit(1)).over(of_type) / (FOLDS + 1))
    hours = (hours.withColumns({"total": F.sum("rows").over(of_type), "back": F.floor(from_end / length)})
             .where(F.col("total") > LEAST_ROWS)
             .select("building_type", "ts", F.when(F.col("back") < FOLDS, FOLDS - 1 - F.col("back")).otherwise(-1).cast("int").alias("block")))
    return rows.join(hours, ["building_type", "ts"])


def _means(rows: DataFrame) -> DataFrame:
    """Mean target of each building and hour of day over the hours before each fold's validation block.

    Fold FOLDS trains on everything. A building without earlier readings takes the mean of its type.
    """
    sums = rows.groupBy("building_type", "building_num", "h", "block").agg(F.sum("target").alias("s"), F.count(F.lit(1)).alias("n"))
    folds = F.array(*map(F.lit, range(FOLDS + 1)))
    earlier = F.when(F.col("block") < F.col("fold"), F.lit(1)).otherwise(0)
    each = (sums.withColumn("fold", F.explode(folds)).groupBy("building_type", "building_num", "h", "fold")
            .agg(F.sum(F.col("s") * earlier).alias("s"), F.sum(F.col("n") * earlier).alias("n")))
    of_type = each.groupBy("building_type", "fold").agg((F.try_divide(F.sum("s"), F.sum("n"))).alias("type_mean"))
    return each.join(F.broadcast(of_type), ["building_type", "fold"]).select(
        "building_type", "building_num", "h", "fold", F.coalesce(F.try_divide("s", "n"), "type_mean", F.lit(0.0)).alias("mean"))


def _codes(cells: np.ndarray) -> np.ndarray:
    columns = []
    for size in reversed(FEATURES.values()):
        cells, code = np.divmod(cells, size)
        columns.append(code)
    return np.stack(columns[::-1], axis=1)


def _search(drawn: list[Settings], seed: int):
    """Fit some settings on one type and fold: the best round of each, and what it adds to the mean in every cell."""
    def search(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("cell")
        codes = _codes(cells["cell"].to_numpy())
        parts = []
        first = int(cells["task"].iloc[0]) * TRIALS_PER_TASK
        for trial in range(first, min(first + TRIALS_PER_TASK, len(drawn))):
            trees, _ = fit_boosted(codes, list(FEATURES.values()), cells["rows"].to_numpy(), cells["total"].to_numpy(), drawn[trial],
                                   MOST_ROUNDS, (cells["valid_rows"].to_numpy(), cells["valid_total"].to_numpy()), seed=seed)
            parts.append(pd.DataFrame({"building_type": cells["building_type"], "fold": cells["fold"], "cell": cells["cell"],
                                       "trial": trial, "best_round": len(trees), "added": sum(tree.predict(codes) for tree in trees)}))
        return pd.concat(parts)
    return search


def _refit(seed: int):
    """Fit the best settings of a type on all its cells: one row with the trees as text."""
    def refit(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("cell")
        settings, rounds = Settings(**json.loads(cells["params"].iloc[0])), int(cells["rounds"].iloc[0])
        trees, _ = fit_boosted(_codes(cells["cell"].to_numpy()), list(FEATURES.values()), cells["rows"].to_numpy(),
                               cells["total"].to_numpy(), settings, rounds, seed=seed)
        text = json.dumps([{name: values.tolist() for name, values in vars(tree).items()} for tree in trees])
        return pd.DataFrame({"building_type": [cells["building_type"].iloc[0]], "rounds": rounds, "trees": text})
    return refit


def search_settings(rows: DataFrame, trials: int, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The trials of every building type, the refitted models, and the building means that both start from."""
    means = _means(rows).checkpoint()
    each = rows.join(means, ["building_type", "building_num", "h"]).withColumn("left", F.col("target") - F.col("mean"))
    train, valid = F.col("block") < F.col("fold"), F.col("block") == F.col("fold")

    def number(rows_of: Column, value: Column) -> Column:
        return F.sum(F.when(rows_of, value).otherwise(0.0))

    cells = each.where(train | valid).groupBy("building_type", "fold", "cell").agg(
        number(train, F.lit(1.0)).alias("rows"), number(train, F.col("left")).alias("total"),
        number(valid, F.lit(1.0)).alias("valid_rows"), number(valid, F.col("left")).alias("valid_total")).checkpoint()
    drawn = draw_settings(trials, seed)
    tasks = F.array(*map(F.lit, range(-(-trials // TRIALS_PER_TASK))))
    added = (cells.where(F.col("fold") < FOLDS).withColumn("task", F.explode(tasks)).groupBy("building_type", "fold", "task")
             .applyInPandas(_search(drawn, seed), "building_type string, fold int, cell int, trial int, best_round int, added double")
             .checkpoint())
    by_cell = added.groupBy("building_type", "fold", "cell").agg(F.collect_list(F.struct("trial", "added")).alias("tried"))
    forecast = F.greatest(F.expm1(F.col("mean") + F.col("one.added")), F.lit(0.0))
    scores = (each.where(valid).join(by_cell, ["building_type", "fold", "cell"]).withColumn("one", F.explode("tried"))
              .groupBy("building_type", "fold", F.col("one.trial").alias("trial"))
              .agg((F.avg(smape_terms(F.col("y"), forecast)) * 100).alias("smape")))
    rounds = added.groupBy("building_type", "fold", "trial").agg(F.max("best_round").alias("best_round"))
    params = rows.sparkSession.createDataFrame([(trial, json.dumps(asdict(one))) for trial, one in enumerate(drawn)], "trial int, params string")
    lowest = Window.partitionBy("building_type").orderBy("smape", "trial")
    found = (scores.join(rounds, ["building_type", "fold", "trial"]).groupBy("building_type", "trial")
             .agg(F.avg("smape").alias("smape"), F.avg("best_round").alias("best_round"))
             .withColumn("best", F.row_number().over(lowest) == 1).join(F.broadcast(params), "trial")
             .select("building_type", "trial", "params", "smape", "best_round", "best").checkpoint())
    best = found.where("best").select("building_type", "params", F.greatest(F.round("best_round"), F.lit(LEAST_REFIT_ROUNDS)).cast("int").alias("rounds"))
    models = (cells.where(F.col("fold") == FOLDS).join(F.broadcast(best), "building_type").groupBy("building_type")
              .applyInPandas(_refit(seed), "building_type string, rounds int, trees string"))
    return found, models, means.where(F.col("fold") == FOLDS).drop("fold")


def input_key(rows: DataFrame) -> str:
    """The same for the same rows in any order."""
    count, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).head()
    return f"{count}-{int(total or 0) % 2**64:016x}"


def load_parameter_search_job(spark: SparkSession, data_dir: str, store_dir: str | None = None, trials: int = 25,
                              seed: int = 42) -> DataFrame:
    """Try settings of a boosted load model on time-ordered folds of each building type, and refit and store the best.

    Returns one row per type and trial: the settings, the mean SMAPE over the folds, the mean round with the lowest
    validation error, and whether the trial is the type's best. Types with LEAST_ROWS readings or fewer are left out.

    ``store_dir`` keeps every search under its target and features. A search that was stored for the same readings, seed and
    number of trials is returned instead of being repeated. Its trials are written last, so one that was cut off never counts.
    """
    base = require_checkpoint_dir(spark)
    rows = training_readings(spark, data_dir).checkpoint()
    store = f"{store_dir or f'{base.rstrip("/")}/searches'}/{TARGET}/{feature_key(list(FEATURES))}"
    finished = f"{store}/finished"
    key = f"{input_key(rows)}-{seed}-{trials}"
    if path_exists(spark, finished):
        earlier = spark.read.parquet(finished).where(F.col("search") == key).select(F.min("folder")).head()[0]
        if earlier:
            return spark.read.parquet(f"{earlier}/trials")
    found, models, means = search_settings(rows, trials, seed)
    folder = output_dir(spark, "load_parameter_search") if store_dir is None else f"{store}/{key}-{random.SystemRandom().getrandbits(48):012x}"
    models.write.parquet(f"{folder}/models")
    means.write.parquet(f"{folder}/means")
    found.write.parquet(f"{folder}/trials")
    spark.createDataFrame([(key, folder)], "search string, folder string").write.mode("append").parquet(finished)
    return spark.read.parquet(f"{folder}/trials")
