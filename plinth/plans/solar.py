"""Complete the sunshine and solar columns of the meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.timeparts import cyclical
from plinth.functions.weather import solar_geometry
from plinth.operators.imputation import predict_covariate
from plinth.operators.stacking import gbt_learner
from plinth.plans.meter import SITE_LAT, SITE_LON, SITE_TZ, readings
from plinth.session import output_dir, require_checkpoint_dir
from plinth.sources.files import append_run_metrics

WEATHER = ["temperature", "precipitation", "windspeed", "humidity"]
SUNSHINE_FEATURES = [*WEATHER, "elevation", "hour_sin", "hour_cos", "day"]
SOLAR_FEATURES = [*SUNSHINE_FEATURES, "sunshine"]
CHECKED_DAYS = 7


def sun_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with weather and sun position, whether it is day, and whether their solar sensor is dead."""
    rows = readings(spark, data_dir, ["num_date_time", "building_num", "date_text", *WEATHER, "sunshine", "solar"])
    sun = solar_geometry(F.dayofyear("ts"), F.hour("ts"), SITE_LAT, SITE_LON, SITE_TZ)
    hour_sin, hour_cos = cyclical(F.hour("ts"), 24)
    number = {name: F.nanvl(F.col(name), F.lit(None).cast("double")) for name in ("sunshine", "solar")}
    alive = readings(spark, data_dir, ["num_date_time", "building_num", "date_text", "solar"]).where(
        (F.col("solar") > 0) & ~F.isnan("solar")).select("building_num").distinct().withColumn("alive", F.lit(True))
    known = {name: F.coalesce(F.nanvl(F.col(name), F.lit(0.0)), F.lit(0.0)) for name in WEATHER}
    position = {"elevation": sun["elevation"], "hour_sin": hour_sin, "hour_cos": hour_cos, "day": F.dayofyear("ts")}
    return (rows.withColumns(number | known | {"daylight": F.coalesce(sun["daylight_prev"] != 0, F.lit(False))}
                             | {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in position.items()})
            .join(alive, "building_num", "left").withColumn("dead", F.col("alive").isNull()).drop("alive"))


def replace_where(df: DataFrame, replaced: str, train: DataFrame, col: str, features: list[str], highest: float | None,
                  seed: int) -> DataFrame:
    """``df`` with ``col`` predicted from the daylight rows of ``train`` where the flag ``replaced`` is set; 0 at night."""
    known, missing = df.where(~F.col(replaced)), df.where(replaced).drop(col)
    if train.where(F.col("daylight") & F.col(col).isNotNull()).isEmpty():
        return df.withColumn(col, F.when(F.col(replaced), 0.0).otherwise(F.col(col)))
    return known.unionByName(predict_covariate(train, missing, col, "daylight", features, gbt_learner(30, 5, seed), 0.0, highest))


def held_out_errors(rows: DataFrame, col: str, features: list[str], highest: float | None, seed: int) -> dict[str, float | None]:
    """Mean absolute error over the daylight readings of the last CHECKED_DAYS days that have ``col``, of a model fitted before
    them and of the mean before them."""
    known = rows.where(F.col("daylight") & F.col(col).isNotNull())
    last = known.agg(F.max(F.to_date("ts"))).head()[0]
    if last is None:
        return {f"{col}_error": None, f"{col}_mean_error": None}
    late = F.to_date("ts") > F.date_sub(F.lit(last), CHECKED_DAYS)
    before, held = known.where(~late), known.where(late).withColumn("actual", F.col(col))
    mean = before.agg(F.avg(col)).head()[0]
    if mean is None:
        return {f"{col}_error": None, f"{col}_mean_error": None}
    found = replace_where(held.withColumn("hidden", F.lit(True)), "hidden", before, col, features, highest, seed)
    error, mean_error = found.agg(F.avg(F.abs(F.col(col) - F.col("actual"))), F.avg(F.abs(F.col("actual") - mean))).head()
    return {f"{col}_error": error, f"{col}_mean_error": mean_error}


def meter_solar_repair_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Every reading with sunshine and solar: gaps, the forecast week and all values of dead solar sensors are predicted.

    A sensor is dead if it never measured anything above 0. Sunshine is learned from weather and sun position, solar from these
    and sunshine, on readings by day of working sensors; at night both are 0. Logs the errors of both models on a held-out week.
    """
    require_checkpoint_dir(spark)
    rows = sun_readings(spark, data_dir).withColumns({
        "sunshine_filled": F.col("sunshine").isNull(), "solar_filled": F.col("solar").isNull() | F.col("dead")}).checkpoint()
    errors = held_out_errors(rows, "sunshine", SUNSHINE_FEATURES, 1.0, seed)
    sunny = replace_where(rows, "sunshine_filled", rows, "sunshine", SUNSHINE_FEATURES, 1.0, seed).checkpoint()
    working = sunny.where(~F.col("dead"))
    errors |= held_out_errors(working, "solar", SOLAR_FEATURES, None, seed)
    append_run_metrics(spark, f"{out_dir or output_dir(spark, 'meter_solar_repair')}/runs", "meter_solar_repair", seed,
                       {"checked_days": CHECKED_DAYS}, errors)
    return replace_where(sunny, "solar_filled", working, "solar", SOLAR_FEATURES, None, seed).select(
        "num_date_time", "sunshine", "solar", "sunshine_filled", "solar_filled")
