"""Building-load jobs: cleaning, calendar, weather and solar features over hourly meter readings.

Every job reads ``meter_readings`` (hourly weather and load per building), and some also
``buildings`` and ``outage_windows``, from a folder of Parquet tables. Readings may arrive
repeated or late; jobs collapse exact repeats by their ``num_date_time`` key before work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.functions.numeric import clip, plain_number
from plinth.functions.timeparts import calendar_parts, cyclical, days_in_month, parse_hour_text, season_phase, week_chunk
from plinth.functions.weather import cooling_degree, discomfort_index, perceived_temperature, solar_geometry
from plinth.operators.backoff import attach_levels, fit_levels, level_deviation, level_mean
from plinth.operators.relational import assign_groups, attach_scalars, flag_intervals
from plinth.operators.rows import collapse_repeats
from plinth.operators.stats import exact_quantiles, moments, profile_columns
from plinth.operators.timeseries import fill_directional, interpolate_by_position, shift_and_trim, upsample
from plinth.sources.tables import read_table

# Monday-first weekday weights applied to the load before hierarchical statistics.
WEEKDAY_WEIGHTS = [0.985, 0.98, 0.98, 0.995, 0.995, 0.99, 0.99]
# Ordered building-type groups used by the per-group models.
TYPE_GROUPS = [["hotel", "apartment"], ["hospital", "research", "data_center"], ["school", "public"],
               ["office", "retail"]]
# Site of the metered buildings: latitude, longitude and UTC offset in hours.
SITE_LAT, SITE_LON, SITE_TZ = 37.5665, 127.7, 9
# National holidays inside the summer season, as MM-dd.
NATIONAL_HOLIDAYS = ["06-06", "08-15"]
WEATHER_COLS = ["temperature", "precipitation", "windspeed", "humidity", "sunshine", "solar", "power_consumption"]


def readings(spark: SparkSession, data_dir: str, cols: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """Meter rows with a parsed zone-free ``ts``; exact repeats collapsed unless ``distinct=False``."""
    df = read_table(spark, data_dir, "meter_readings", cols)
    if distinct:
        df = collapse_repeats(df, ["num_date_time"])
    return df.withColumn("ts", parse_hour_text("date_text"))


def equipment_number(c: str):
    """Equipment text ('-' for none) as a number; anything that is not a number gives null."""
    return plain_number(F.trim(F.col(c)))


def normalised_type(c: str = "building_type"):
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


# --------------------------------------------------------------------------- buildings

def building_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment segment (ESS / PVC / NoPVC) and facility ratios per building."""
    b = read_table(spark, data_dir, "buildings",
                   ["building_num", "all_area", "cooling_area", "pvc", "ess", "pcs"])
    pvc, ess, pcs = (F.coalesce(equipment_number(c), F.lit(0.0)) for c in ("pvc", "ess", "pcs"))
    return b.select(
        "building_num",
        F.when((pvc > 0) & (pcs > 0), "ESS").when(pvc > 0, "PVC").otherwise("NoPVC").alias("segment"),
        F.try_divide(pvc, F.col("cooling_area") + 1e-6).alias("pvc_per_cooling"),
        F.try_divide(ess + pcs, F.col("all_area") + 1e-6).alias("storage_per_area"),
        (pvc > 0).cast("int").alias("has_pvc"), (ess > 0).cast("int").alias("has_ess"),
        (pcs > 0).cast("int").alias("has_pcs"))


BUILDING_SEGMENTS_SQL = """
WITH b AS (
  SELECT building_num, all_area, cooling_area,
         coalesce(try_cast(trim(pvc) AS DOUBLE), 0) AS pvc,
         coalesce(try_cast(trim(ess) AS DOUBLE), 0) AS ess,
         coalesce(try_cast(trim(pcs) AS DOUBLE), 0) AS pcs
  FROM buildings)
SELECT building_num,
       CASE WHEN pvc > 0 AND pcs > 0 THEN 'ESS' WHEN pvc > 0 THEN 'PVC' ELSE 'NoPVC' END AS segment,
       pvc / (cooling_area + 1e-6) AS pvc_per_cooling,
       (ess + pcs) / (all_area + 1e-6) AS storage_per_area,
       CAST(pvc > 0 AS INTEGER) AS has_pvc, CAST(ess > 0 AS INTEGER) AS has_ess, CAST(pcs > 0 AS INTEGER) AS has_pcs
FROM b
"""


def building_type_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based index of the building-type group holding each building's normalised type."""
    b = read_table(spark, data_dir, "buildings", ["building_num", "building_type"])
    return assign_groups(b, normalised_type(), TYPE_GROUPS).select("building_num", "group_idx")


BUILDING_TYPE_GROUPS_SQL = """
SELECT building_num,
       CAST(CASE lower(trim(building_type, ' \t\n\r'))
         WHEN 'hotel' THEN 0 WHEN 'apartment' THEN 0
         WHEN 'hospital' THEN 1 WHEN 'research' THEN 1 WHEN 'data_center' THEN 1
         WHEN 'school' THEN 2 WHEN 'public' THEN 2
         WHEN 'office' THEN 3 WHEN 'retail' THEN 3 END AS INTEGER) AS group_idx
FROM buildings
"""


# --------------------------------------------------------------------------- baseline forecast

def load_baseline_forecast(spark: SparkSession, data_dir: str,
                           cutoff: str = "2024-08-18 00:00:00", score_end: str = "2024-08-24 23:00:00") -> DataFrame:
    """Back-off mean forecast per (building, hour, weekday) scored by SMAPE on the week after ``cutoff``.

    The forecast for a scored hour is the training mean of the same building, hour of day and
    weekday; missing levels fall back to (building, hour), the building, then the global mean.
    All levels come from one small grid per building, which the scored rows join once.
    Exact repeats are identical copies, so the non-null filter runs below their collapse and
    reaches the scan.
    """
    raw = read_table(spark, data_dir, "meter_readings", ["num_date_time", "building_num", "date_text", "power_consumption"])
    r = collapse_repeats(raw.where(F.col("power_consumption").isNotNull()), ["num_date_time"]).withColumn(
        "ts", parse_hour_text("date_text"))
    r = r.select(
        "building_num", "ts", F.col("power_consumption").alias("y"),
        F.hour("ts").alias("h"), F.weekday("ts").alias("wd"))
    cut, end = F.lit(cutoff).cast("timestamp_ntz"), F.lit(score_end).cast("timestamp_ntz")
    fit = r.where(F.col("ts") < cut)
    score = r.where((F.col("ts") >= cut) & (F.col("ts") <= end))
    slots = {"h": range(24), "wd": range(7)}
    grid = fit_levels(fit, ["building_num"], slots, {"hour_weekday": ("y", ["h", "wd"]), "hour": ("y", ["h"]), "building": ("y", [])})
    s = attach_scalars(attach_levels(score, grid, ["building_num"], slots), fit.agg(F.avg("y").alias("overall")))
    p = F.coalesce(level_mean("hour_weekday"), level_mean("hour"), level_mean("building"), "overall")
    err = F.lit(2.0) * F.abs(p - F.col("y")) / (F.abs(F.col("y")) + F.abs(p) + F.lit(1e-8))
    return (s.groupBy("building_num")
            .agg((F.avg(err) * 100).alias("smape"), F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(level_mean("hour_weekday").isNull()).alias("n_backoff")))


LOAD_BASELINE_FORECAST_SQL = """
WITH r AS (
  SELECT DISTINCT num_date_time, building_num, date_text, power_consumption FROM meter_readings),
p AS (
  SELECT building_num, strptime(date_text, '%Y%m%d %H') AS ts, power_consumption AS y
  FROM r WHERE power_consumption IS NOT NULL),
q AS (SELECT *, hour(ts) AS h, isodow(ts) - 1 AS wd FROM p),
fit AS (SELECT * FROM q WHERE ts < TIMESTAMP '2024-08-18 00:00:00'),
sc AS (SELECT * FROM q WHERE ts >= TIMESTAMP '2024-08-18 00:00:00' AND ts <= TIMESTAMP '2024-08-24 23:00:00'),
l1 AS (SELECT building_num, h, wd, avg(y) AS m1 FROM fit GROUP BY ALL),
l2 AS (SELECT building_num, h, avg(y) AS m2 FROM fit GROUP BY ALL),
l3 AS (SELECT building_num, avg(y) AS m3 FROM fit GROUP BY ALL),
g AS (SELECT avg(y) AS m4 FROM fit),
j AS (
  SELECT sc.building_num, sc.y, l1.m1, coalesce(l1.m1, l2.m2, l3.m3, g.m4) AS p
  FROM sc LEFT JOIN l1 USING (building_num, h, wd) LEFT JOIN l2 USING (building_num, h)
  LEFT JOIN l3 USING (building_num) CROSS JOIN g)
SELECT building_num, 100 * avg(2 * abs(p - y) / (abs(y) + abs(p) + 1e-8)) AS smape,
       count(*) AS n_rows, count(*) FILTER (WHERE m1 IS NULL) AS n_backoff
FROM j GROUP BY building_num
"""


# --------------------------------------------------------------------------- hierarchical statistics

# Readings without a readable time have an hour and weekday of -1.
HOUR_SLOTS = {"h": range(-1, 24), "wd": range(-1, 7), "hol": range(2)}
STAT_LEVELS = {"hour_weekday": ("w", ["h", "wd"]), "hour_holiday": ("w", ["h", "hol"]), "hour": ("w", ["h"]), "building": ("w", []),
               "building_hour": ("y", ["h"])}


def hierarchical_stats(fit: DataFrame, rows: DataFrame, key: str = "building_num", halves: bool = False) -> DataFrame:
    """Weekday-weighted target mean and sample deviation with back-off, attached to ``rows``.

    Both frames carry ``key``, ``h`` (hour), ``wd`` (weekday, Monday 0) and ``hol`` (0/1);
    ``fit`` also carries ``y``. Levels are (key, h, wd), (key, h, hol), (key, h) and (key); a
    missing mean or deviation falls through the later levels and finally to the unweighted
    global value, each independently. ``bld_mean``/``bld_std`` are the (key) level alone,
    ``bh_mean`` is the unweighted mean of (key, h).

    With ``halves``, both frames also carry ``half`` (0/1), and a row takes the statistics of the other half only.
    """
    keys = [key, "half"] if halves else [key]
    weights = F.array(*[F.lit(w) for w in WEEKDAY_WEIGHTS])
    fw = fit.withColumn("w", F.col("y") * F.element_at(weights, F.col("wd") + 1))
    grid = fit_levels(fw, keys, HOUR_SLOTS, STAT_LEVELS)
    in_half = [F.when(F.col("half") == half, F.col("y")) for half in (0, 1)] if halves else [F.col("y")]
    overall = fit.agg(F.array(*[F.avg(y) for y in in_half]).alias("g_means"), F.array(*[F.stddev_samp(y) for y in in_half]).alias("g_stds"))
    if halves:
        rows = rows.withColumn("half", 1 - F.col("half"))
    j = attach_scalars(attach_levels(rows, grid, keys, HOUR_SLOTS), overall)
    half = F.col("half") if halves else F.lit(0)
    levels = ("hour_weekday", "hour_holiday", "hour", "building")
    return j.withColumns({
        "stat_mean": F.coalesce(*[level_mean(name) for name in levels], F.get("g_means", half)),
        "stat_std": F.coalesce(*[level_deviation(name) for name in levels], F.get("g_stds", half)),
        "bld_mean": level_mean("building"), "bld_std": level_deviation("building"), "bh_mean": level_mean("building_hour"),
    }).drop("g_means", "g_stds", *[f"{name}_{part}" for name in STAT_LEVELS for part in ("n", "mean", "ss")])


def _with_hour_parts(r: DataFrame, buildings: DataFrame) -> DataFrame:
    days_off = buildings.select("building_num", "closed_weekdays")
    return (r.join(days_off, "building_num", "left")
            .withColumn("h", F.hour("ts")).withColumn("wd", F.weekday("ts"))
            .withColumn("hol", F.coalesce(F.array_contains("closed_weekdays", F.col("wd")), F.lit(False)).cast("int")))


def meter_hierarchical_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-off weekday-weighted load statistics attached to every distinct reading."""
    r = readings(spark, data_dir, ["num_date_time", "building_num", "date_text", "power_consumption"])
    rows = _with_hour_parts(r, read_table(spark, data_dir, "buildings"))
    fit = rows.where(F.col("power_consumption").isNotNull()).withColumnRenamed("power_consumption", "y")
    out = hierarchical_stats(fit, rows)
    return out.select("num_date_time", "stat_mean", "stat_std", "bld_mean", "bld_std")


METER_HIERARCHICAL_STATS_SQL = """
WITH r AS (SELECT DISTINCT num_date_time, building_num, date_text, power_consumption FROM meter_readings),
q AS (
  SELECT r.num_date_time, r.building_num, r.power_consumption AS y,
         hour(strptime(r.date_text, '%Y%m%d %H')) AS h, isodow(strptime(r.date_text, '%Y%m%d %H')) - 1 AS wd,
         coalesce(list_contains(b.closed_weekdays, isodow(strptime(r.date_text, '%Y%m%d %H')) - 1), false)::INT AS hol
  FROM r LEFT JOIN buildings b USING (building_num)),
fit AS (
  SELECT *, y * ([0.985, 0.98, 0.98, 0.995, 0.995, 0.99, 0.99])[wd + 1] AS w FROM q WHERE y IS NOT NULL),
l1 AS (SELECT building_num, h, wd, avg(w) m1, stddev_samp(w) s1 FROM fit GROUP BY ALL),
l2 AS (SELECT building_num, h, hol, avg(w) m2, stddev_samp(w) s2 FROM fit GROUP BY ALL),
l3 AS (SELECT building_num, h, avg(w) m3, stddev_samp(w) s3 FROM fit GROUP BY ALL),
l4 AS (SELECT building_num, avg(w) bld_mean, stddev_samp(w) bld_std FROM fit GROUP BY ALL),
g AS (SELECT avg(y) gm, stddev_samp(y) gs FROM fit)
SELECT q.num_date_time,
       coalesce(m1, m2, m3, bld_mean, gm) AS stat_mean,
       coalesce(s1, s2, s3, bld_std, gs) AS stat_std,
       bld_mean, bld_std
FROM q LEFT JOIN l1 USING (building_num, h, wd) LEFT JOIN l2 USING (building_num, h, hol)
LEFT JOIN l3 USING (building_num, h) LEFT JOIN l4 USING (building_num) CROSS JOIN g
"""


# --------------------------------------------------------------------------- row features

def meter_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and cyclical encodings of each reading hour."""
    r = readings(spark, data_dir, ["num_date_time", "date_text"])
    parts = calendar_parts(F.col("ts"))
    hs, hc = cyclical(parts["hour"], 24)
    ws, _ = cyclical(parts["weekday"], 7)
    ms, _ = cyclical(parts["day"] - 1, days_in_month(F.col("ts")).cast("double"))
    ss, sc = season_phase(F.col("ts"), "06-01", "09-01")
    return r.select("num_date_time", *[parts[k].alias(k) for k in ("year", "month", "day", "hour", "weekday",
                                                                   "day_name", "day_of_year")],
                    hs.alias("hour_sin"), hc.alias("hour_cos"), ws.alias("weekday_sin"),
                    ms.alias("month_day_sin"), ss.alias("season_sin"), sc.alias("season_cos"))


METER_CALENDAR_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT num_date_time, strptime(date_text, '%Y%m%d %H') AS ts FROM meter_readings),
s AS (SELECT *, make_timestamp(year(ts), 6, 1, 0, 0, 0) AS s0, make_timestamp(year(ts), 9, 1, 0, 0, 0) AS s1 FROM r)
SELECT num_date_time, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour,
       (isodow(ts) - 1)::INT AS weekday, dayname(ts) AS day_name, dayofyear(ts)::INT AS day_of_year,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS weekday_sin,
       sin(2 * pi() * (day(ts) - 1) / day(last_day(ts))) AS month_day_sin,
       CASE WHEN ts >= s0 AND ts < s1 THEN sin(2 * pi() * epoch(ts - s0) / epoch(s1 - s0)) END AS season_sin,
       CASE WHEN ts >= s0 AND ts < s1 THEN cos(2 * pi() * epoch(ts - s0) / epoch(s1 - s0)) END AS season_cos
FROM s
"""


def meter_weather_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceived temperature, cooling degree hours and discomfort index per reading."""
    r = readings(spark, data_dir, ["num_date_time", "date_text", "temperature", "humidity", "windspeed"])
    t = F.col("temperature")
    rh = F.when(F.col("humidity") != 0, F.col("humidity"))
    w = F.when(F.col("windspeed") != 0, F.col("windspeed"))
    return r.select("num_date_time", perceived_temperature(t, rh, w).alias("pt"),
                    cooling_degree(t).alias("cdh"), discomfort_index(t, rh).alias("di"))


METER_WEATHER_INDICES_SQL = """
WITH r AS (
  SELECT DISTINCT num_date_time, temperature AS t, nullif(humidity, 0) AS rh, nullif(windspeed, 0) AS w
  FROM meter_readings)
SELECT num_date_time,
       t + 0.33 * 6.105 * exp(17.27 * t / (237.7 + t)) * rh / 100 - 0.7 * w - 4 AS pt,
       CASE WHEN t IS NULL THEN NULL WHEN t - 26 > 0 THEN t - 26 ELSE 0.0 END AS cdh,
       0.81 * t + 0.01 * rh * (0.99 * t - 14.3) + 46.3 AS di
FROM r
"""


def meter_solar_geometry(spark: SparkSession, data_dir: str, lat: float = SITE_LAT, lon: float = SITE_LON,
                         tz_hours: float = SITE_TZ) -> DataFrame:
    """Sunrise, sunset, daylight flags and solar elevation per reading hour at the site."""
    r = readings(spark, data_dir, ["num_date_time", "date_text"])
    g = solar_geometry(F.dayofyear("ts"), F.hour("ts"), lat, lon, tz_hours)
    return r.select("num_date_time", *[g[k].alias(k) for k in ("sunrise", "sunset", "daylight_prev",
                                                               "daylight_instant", "daylight_next", "elevation")])


METER_SOLAR_GEOMETRY_SQL = """
WITH r AS (
  SELECT DISTINCT num_date_time, dayofyear(strptime(date_text, '%Y%m%d %H'))::DOUBLE AS n,
         hour(strptime(date_text, '%Y%m%d %H'))::DOUBLE AS h FROM meter_readings),
a AS (
  SELECT *, radians(23.44 * sin(radians(360 * (284 + n) / 365))) AS decl, 2 * pi() * (n - 81) / 364 AS b FROM r),
c AS (
  SELECT *, (4 * (127.7 - 15 * 9) + 9.87 * sin(2 * b) - 7.53 * cos(b) - 1.5 * sin(b)) / 60 AS tc,
         (12 / pi()) * acos(greatest(-1.0, least(1.0, -tan(radians(37.5665)) * tan(decl)))) AS half FROM a),
d AS (SELECT *, 12 - half - tc AS sunrise, 12 + half - tc AS sunset FROM c)
SELECT num_date_time, sunrise, sunset,
       (h > sunrise AND h - 1 < sunset)::INT AS daylight_prev,
       (h >= sunrise AND h < sunset)::INT AS daylight_instant,
       (h + 1 > sunrise AND h < sunset)::INT AS daylight_next,
       degrees(asin(sin(radians(37.5665)) * sin(decl)
                    + cos(radians(37.5665)) * cos(decl) * cos(radians(15 * (h - 0.5 + tc - 12))))) AS elevation
FROM d
"""


def meter_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building and day, total sunshine (clipped to [0, 24]) and solar energy in kWh, on every reading."""
    r = read_table(spark, data_dir, "meter_readings", ["num_date_time", "building_num", "date_text", "sunshine", "solar"])
    r = collapse_repeats(r, ["num_date_time"]).withColumn("day", F.substring("date_text", 1, 8))
    day = (r.groupBy("building_num", "day")
           .agg(F.coalesce(F.sum(clip(F.col("sunshine"), 0.0, 24.0)), F.lit(0.0)).alias("daily_sunshine"),
                F.coalesce(F.sum("solar") / 3.6, F.lit(0.0)).alias("daily_solar_kwh")))
    return r.join(day, ["building_num", "day"], "left").select("num_date_time", "daily_sunshine", "daily_solar_kwh")


METER_DAILY_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT num_date_time, building_num, substr(date_text, 1, 8) AS day, sunshine, solar FROM meter_readings),
d AS (
  SELECT building_num, day,
         coalesce(sum(CASE WHEN sunshine < 0 THEN 0 WHEN sunshine > 24 THEN 24 ELSE sunshine END), 0) AS daily_sunshine,
         coalesce(sum(solar) / 3.6, 0) AS daily_solar_kwh
  FROM r GROUP BY ALL)
SELECT num_date_time, daily_sunshine, daily_solar_kwh FROM r JOIN d USING (building_num, day)
"""


def meter_pv_features(spark: SparkSession, data_dir: str, performance_ratio: float = 0.8) -> DataFrame:
    """Solar generation features per reading from equipment capacities and daily irradiation."""
    r = read_table(spark, data_dir, "meter_readings", ["num_date_time", "building_num", "date_text", "sunshine", "solar"])
    r = collapse_repeats(r, ["num_date_time"]).withColumn("day", F.substring("date_text", 1, 8))
    day = (r.groupBy("building_num", "day")
           .agg(F.coalesce(F.sum("solar"), F.lit(0.0)).alias("solar_sum"),
                F.coalesce(F.sum(clip(F.col("sunshine"), 0.0, 24.0)), F.lit(0.0)).alias("daily_sun")))
    b = read_table(spark, data_dir, "buildings", ["building_num", "pvc", "ess", "pcs"]).select(
        "building_num", *[F.coalesce(equipment_number(c), F.lit(0.0)).alias(c) for c in ("pvc", "ess", "pcs")])
    j = r.join(day, ["building_num", "day"], "left").join(b, "building_num", "left")
    pv_daily_raw = F.col("pvc") * (F.col("solar_sum") / 3.6) * performance_ratio
    j = j.withColumn("pv_daily", F.when(pv_daily_raw < 0, F.lit(0.0)).otherwise(pv_daily_raw))
    hourly = F.when((F.col("solar_sum") > 0) & F.col("solar").isNotNull(),
                    F.col("pv_daily") * F.col("solar") / F.col("solar_sum")).otherwise(F.lit(0.0))
    j = j.withColumn("pv_hourly", hourly)
    pcs_pos = F.when(F.col("pcs") < 0, F.lit(0.0)).otherwise(F.col("pcs"))
    return j.select(
        "num_date_time", "pv_daily", "pv_hourly",
        (F.col("pvc") * F.col("daily_sun")).alias("pv_sun"),
        (F.col("solar") * F.col("pvc")).alias("pv_solar"),
        F.least(F.col("pv_hourly"), pcs_pos).alias("pv_capped"),
        (F.col("ess") / F.greatest(F.col("pvc"), F.lit(1e-6))).alias("ess_ratio"))


METER_PV_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT num_date_time, building_num, substr(date_text, 1, 8) AS day, sunshine, solar FROM meter_readings),
d AS (
  SELECT building_num, day, coalesce(sum(solar), 0) AS solar_sum,
         coalesce(sum(CASE WHEN sunshine < 0 THEN 0 WHEN sunshine > 24 THEN 24 ELSE sunshine END), 0) AS daily_sun
  FROM r GROUP BY ALL),
b AS (
  SELECT building_num, coalesce(try_cast(trim(pvc) AS DOUBLE), 0) AS pvc,
         coalesce(try_cast(trim(ess) AS DOUBLE), 0) AS ess, coalesce(try_cast(trim(pcs) AS DOUBLE), 0) AS pcs
  FROM buildings),
j AS (
  SELECT r.*, d.solar_sum, d.daily_sun, b.pvc, b.ess, b.pcs,
         CASE WHEN b.pvc * (d.solar_sum / 3.6) * 0.8 < 0 THEN 0.0 ELSE b.pvc * (d.solar_sum / 3.6) * 0.8 END AS pv_daily
  FROM r LEFT JOIN d USING (building_num, day) LEFT JOIN b USING (building_num)),
k AS (
  SELECT *, CASE WHEN solar_sum > 0 AND solar IS NOT NULL THEN pv_daily * solar / solar_sum ELSE 0.0 END AS pv_hourly FROM j)
SELECT num_date_time, pv_daily, pv_hourly, pvc * daily_sun AS pv_sun, solar * pvc AS pv_solar,
       least(pv_hourly, greatest(pcs, 0)) AS pv_capped, ess / greatest(pvc, 1e-6) AS ess_ratio
FROM k
"""


# --------------------------------------------------------------------------- gap filling

def meter_interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear fill of temperature, wind speed and humidity by row position per building."""
    r = readings(spark, data_dir, ["num_date_time", "building_num", "date_text", "temperature", "windspeed", "humidity"])
    r = r.withColumns({c: F.when(F.col(c) != 0, F.col(c)) for c in ("windspeed", "humidity")})
    out = interpolate_by_position(r, ["building_num"], ["ts"], ["temperature", "windspeed", "humidity"], edges="both",
                                  chunk=week_chunk("ts"))
    return out.select("num_date_time", "temperature", "windspeed", "humidity")


def _position_fill_sql(cols: list[str]) -> str:
    parts = []
    for c in cols:
        parts.append(f"""
  CASE WHEN {c} IS NOT NULL THEN {c}
       WHEN pv_{c} IS NOT NULL AND nv_{c} IS NOT NULL
         THEN pv_{c} + (nv_{c} - pv_{c}) * (pos - pp_{c})::DOUBLE / (np_{c} - pp_{c})
       ELSE coalesce(pv_{c}, nv_{c}) END AS {c}""")
    wins = []
    for c in cols:
        wins.append(f"""
  last({c} IGNORE NULLS) OVER (PARTITION BY building_num ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_{c},
  last(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY building_num ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_{c},
  first({c} IGNORE NULLS) OVER (PARTITION BY building_num ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_{c},
  first(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY building_num ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np_{c}""")
    return ",".join(wins), ",".join(parts)


_W, _P = _position_fill_sql(["temperature", "windspeed", "humidity"])
METER_INTERPOLATE_GAPS_SQL = f"""
WITH r AS (
  SELECT DISTINCT num_date_time, building_num, strptime(date_text, '%Y%m%d %H') AS ts, temperature,
         nullif(windspeed, 0) AS windspeed, nullif(humidity, 0) AS humidity FROM meter_readings),
p AS (SELECT *, row_number() OVER (PARTITION BY building_num ORDER BY ts) AS pos FROM r),
w AS (SELECT *, {_W} FROM p)
SELECT num_date_time, {_P} FROM w
"""


def meter_fill_directional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward then backward fill of precipitation, sunshine and solar per building in time order."""
    cols = ["precipitation", "sunshine", "solar"]
    r = readings(spark, data_dir, ["num_date_time", "building_num", "date_text", *cols])
    return fill_directional(r, ["building_num"], ["ts"], cols, chunk=week_chunk("ts")).select("num_date_time", *cols)


METER_FILL_DIRECTIONAL_SQL = """
WITH r AS (
  SELECT DISTINCT num_date_time, building_num, strptime(date_text, '%Y%m%d %H') AS ts, precipitation, sunshine, solar
  FROM meter_readings)
SELECT num_date_time,
""" + ",\n".join(
    f"""  coalesce({c}, last({c} IGNORE NULLS) OVER (PARTITION BY building_num ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first({c} IGNORE NULLS) OVER (PARTITION BY building_num ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"""
    for c in ["precipitation", "sunshine", "solar"]) + "\nFROM r\n"


def meter_upsample(spark: SparkSession, data_dir: str, minutes: int = 20) -> DataFrame:
    """Insert rows every ``minutes`` inside gaps of each building's series (weather linear, load carried)."""
    r = readings(spark, data_dir, ["num_date_time", "building_num", "date_text", "temperature", "humidity",
                                   "power_consumption"])
    r = r.where(F.col("ts").isNotNull())
    return upsample(r, ["building_num"], "ts", ["temperature", "humidity"], ["power_consumption"], minutes, week_chunk("ts"))


METER_UPSAMPLE_SQL = """
WITH r AS (
  SELECT DISTINCT num_date_time, building_num, strptime(date_text, '%Y%m%d %H') AS ts, temperature, humidity,
         power_consumption FROM meter_readings),
n AS (
  SELECT *, lead(ts) OVER w AS t1, lead(temperature) OVER w AS t_n, lead(humidity) OVER w AS h_n
  FROM r WINDOW w AS (PARTITION BY building_num ORDER BY ts)),
g AS (SELECT *, epoch(t1 - ts) AS gap, floor(epoch(t1 - ts) / 1200)::BIGINT AS m FROM n),
e AS (
  SELECT g.*, j FROM g, unnest(CASE WHEN t1 IS NOT NULL AND m - 1 >= 1 THEN list_concat([0], range(1, m)) ELSE [0] END) AS u(j))
SELECT building_num, ts + to_minutes(20 * j) AS ts,
       CASE WHEN j = 0 THEN temperature ELSE temperature + (t_n - temperature) * (j * 1200.0) / gap END AS temperature,
       CASE WHEN j = 0 THEN humidity ELSE humidity + (h_n - humidity) * (j * 1200.0) / gap END AS humidity,
       power_consumption, CASE WHEN j = 0 THEN 0 ELSE 1 END AS is_interpolated
FROM e
"""


def meter_shift_and_trim(spark: SparkSession, data_dir: str, start: str = "2024-07-01 00:00:00",
                         rows: int = 6, building_num: int | None = None) -> DataFrame:
    """Lag one building's load by ``rows`` positions from ``start`` on, dropping ``rows`` rows at each end.

    The building defaults to the smallest building number in the readings.
    """
    r = readings(spark, data_dir, ["num_date_time", "building_num", "date_text", "power_consumption"])
    if building_num is None:
        first = r.agg(F.min("building_num").alias("b"))
        r = r.join(first, r.building_num == first.b, "left_semi")
    else:
        r = r.where(F.col("building_num") == building_num)
    r = r.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    out = shift_and_trim(r, ["building_num"], ["ts"], "power_consumption", rows, "shifted_power", week_chunk("ts"))
    return out.select("num_date_time", "shifted_power")


METER_SHIFT_AND_TRIM_SQL = """
WITH r AS (
  SELECT DISTINCT num_date_time, building_num, strptime(date_text, '%Y%m%d %H') AS ts, power_consumption
  FROM meter_readings),
b AS (SELECT * FROM r WHERE building_num = (SELECT min(building_num) FROM r) AND ts >= TIMESTAMP '2024-07-01 00:00:00'),
p AS (
  SELECT num_date_time, row_number() OVER (ORDER BY ts) AS pos, count(*) OVER () AS n,
         lag(power_consumption, 6) OVER (ORDER BY ts) AS shifted_power FROM b)
SELECT num_date_time, shifted_power FROM p WHERE pos > 6 AND pos <= n - 6
"""


# --------------------------------------------------------------------------- windows and days off

def meter_exclude_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every reading (repeats kept) inside an outage or closure window of its building."""
    r = readings(spark, data_dir, ["num_date_time", "building_num", "date_text"], distinct=False)
    w = (read_table(spark, data_dir, "outage_windows", ["building_num", "start_ts", "end_ts", "reason"])
         .where(F.col("reason").isin("outage", "closure")))
    return flag_intervals(r, w, "building_num", "ts").select("num_date_time", "removed")


METER_EXCLUDE_WINDOWS_SQL = """
SELECT m.num_date_time,
       EXISTS (SELECT 1 FROM outage_windows w
               WHERE w.building_num = m.building_num AND w.reason IN ('outage', 'closure')
                 AND strptime(m.date_text, '%Y%m%d %H') BETWEEN w.start_ts AND w.end_ts) AS removed
FROM meter_readings m
"""


def meter_holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0 normal, 1 weekly day off or national holiday (training hours), 2 special closure day."""
    r = readings(spark, data_dir, ["num_date_time", "building_num", "date_text", "power_consumption"])
    r = r.withColumn("date", F.to_date("ts"))
    b = read_table(spark, data_dir, "buildings", ["building_num", "closed_weekdays"])
    closures = (read_table(spark, data_dir, "outage_windows", ["building_num", "start_ts", "end_ts", "reason"])
                .where((F.col("reason") == "closure") & (F.col("start_ts") <= F.col("end_ts")))
                .select("building_num", F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("date"))
                .distinct().withColumn("_closed", F.lit(True)))
    j = r.join(b, "building_num", "left").join(closures, ["building_num", "date"], "left")
    weekly = F.coalesce(F.array_contains("closed_weekdays", F.weekday("ts")), F.lit(False))
    national = F.date_format("date", "MM-dd").isin(*NATIONAL_HOLIDAYS) & F.col("power_consumption").isNotNull()
    return j.select("num_date_time",
                    F.when(F.col("_closed"), 2).when(weekly | national, 1).otherwise(0).cast("int").alias("holiday"))


METER_HOLIDAY_FLAGS_SQL = """
WITH r AS (
  SELECT DISTINCT num_date_time, building_num, strptime(date_text, '%Y%m%d %H') AS ts, power_consumption
  FROM meter_readings)
SELECT r.num_date_time,
  (CASE WHEN EXISTS (SELECT 1 FROM outage_windows w WHERE w.reason = 'closure' AND w.building_num = r.building_num
                     AND CAST(r.ts AS DATE) BETWEEN CAST(w.start_ts AS DATE) AND CAST(w.end_ts AS DATE)) THEN 2
        WHEN coalesce(list_contains(b.closed_weekdays, isodow(r.ts) - 1), false)
             OR (strftime(r.ts, '%m-%d') IN ('06-06', '08-15') AND r.power_consumption IS NOT NULL) THEN 1
        ELSE 0 END)::INT AS holiday
FROM r LEFT JOIN buildings b USING (building_num)
"""


def meter_sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero wind speed or humidity becomes null; building equipment text becomes numbers ('-' null)."""
    r = read_table(spark, data_dir, "meter_readings", ["num_date_time", "building_num", "windspeed", "humidity"])
    b = read_table(spark, data_dir, "buildings", ["building_num", "pvc", "ess", "pcs"])
    j = r.join(b, "building_num", "left")
    return j.select("num_date_time",
                    F.when(F.col("windspeed") != 0, F.col("windspeed")).alias("windspeed"),
                    F.when(F.col("humidity") != 0, F.col("humidity")).alias("humidity"),
                    equipment_number("pvc").alias("pvc_kw"), equipment_number("ess").alias("ess_kwh"),
                    equipment_number("pcs").alias("pcs_kw"))


METER_SENTINEL_TO_NULL_SQL = """
SELECT m.num_date_time, nullif(m.windspeed, 0) AS windspeed, nullif(m.humidity, 0) AS humidity,
       try_cast(trim(b.pvc) AS DOUBLE) AS pvc_kw, try_cast(trim(b.ess) AS DOUBLE) AS ess_kwh,
       try_cast(trim(b.pcs) AS DOUBLE) AS pcs_kw
FROM meter_readings m LEFT JOIN buildings b USING (building_num)
"""


# --------------------------------------------------------------------------- statistics

def meter_compare_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather column moments in the training period against the forecast horizon."""
    r = collapse_repeats(read_table(spark, data_dir, "meter_readings",
                                    ["num_date_time", "temperature", "windspeed", "humidity", "power_consumption"]),
                         ["num_date_time"])
    r = r.select(F.when(F.col("power_consumption").isNotNull(), "train").otherwise("test").alias("source"),
                 "temperature", F.when(F.col("windspeed") != 0, F.col("windspeed")).alias("windspeed"),
                 F.when(F.col("humidity") != 0, F.col("humidity")).alias("humidity"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
                      for c in ("temperature", "windspeed", "humidity")])
    long = r.select("source", F.explode(pairs).alias("kv")).select("source", "kv.column_name", "kv.v")
    return long.groupBy("source", "column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.var_samp("v").alias("variance"),
        F.stddev_samp("v").alias("stddev"))


METER_COMPARE_DISTRIBUTIONS_SQL = """
WITH r AS (
  SELECT DISTINCT num_date_time, CASE WHEN power_consumption IS NOT NULL THEN 'train' ELSE 'test' END AS source,
         temperature, nullif(windspeed, 0) AS windspeed, nullif(humidity, 0) AS humidity FROM meter_readings),
l AS (
  SELECT source, 'temperature' AS column_name, temperature AS v FROM r
  UNION ALL SELECT source, 'windspeed', windspeed FROM r
  UNION ALL SELECT source, 'humidity', humidity FROM r)
SELECT source, column_name, count(v) AS n, avg(v) AS mean, var_samp(v) AS variance, stddev_samp(v) AS stddev
FROM l GROUP BY ALL
"""


def meter_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the numeric meter columns over all stored rows (repeats counted)."""
    r = read_table(spark, data_dir, "meter_readings", WEATHER_COLS)
    return profile_columns(r, WEATHER_COLS)


METER_PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, min({c}) AS min, max({c}) AS max, avg({c}) AS mean,
       var_samp({c}) AS variance, stddev_samp({c}) AS stddev,
       quantile_cont({c}, 0.01) AS p01, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, quantile_cont({c}, 0.99) AS p99,
       quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr,
       (count(*) - count({c}))::DOUBLE / count(*) AS null_ratio
FROM meter_readings""" for c in WEATHER_COLS)


AUTO_LOG_CANDIDATES = ["precipitation", "windspeed", "humidity", "sunshine", "solar", "power_consumption"]


def choose_log_columns(fit: DataFrame, candidates: list[str], forced: list[str]) -> list[str]:
    """Columns to log: forced ones, and non-negative ones with ``p95/(p05+1e-6) > 20`` or max > 1000.

    The decision reads one statistics row per candidate column, so only that small table
    reaches the driver.
    """
    q = exact_quantiles(fit, candidates, [0.05, 0.95])
    m = moments(fit, candidates).select("column_name", "min", "max")
    stats = {row["column_name"]: row for row in q.join(m, "column_name").collect()}
    chosen = []
    for c in candidates:
        s = stats.get(c)
        if c in forced:
            chosen.append(c)
        elif s is not None and s["min"] is not None and s["min"] >= 0 and (
                (s["p95"] is not None and s["p05"] is not None and s["p95"] / (s["p05"] + 1e-6) > 20)
                or s["max"] > 1000):
            chosen.append(c)
    return chosen


def meter_auto_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ln(1 + max(x, 0))`` of skewed non-negative columns chosen from training rows, long form."""
    r = collapse_repeats(read_table(spark, data_dir, "meter_readings", ["num_date_time", *AUTO_LOG_CANDIDATES]),
                         ["num_date_time"])
    fit = r.where(F.col("power_consumption").isNotNull())
    chosen = choose_log_columns(fit, AUTO_LOG_CANDIDATES, forced=["power_consumption"])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.log1p(F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c))).alias("value"))
                      for c in chosen])
    return r.select("num_date_time", F.explode(pairs).alias("kv")).select("num_date_time", "kv.column_name", "kv.value")


def _auto_log_sql() -> str:
    fit = "(SELECT DISTINCT num_date_time, " + ", ".join(AUTO_LOG_CANDIDATES) + \
          " FROM meter_readings WHERE power_consumption IS NOT NULL)"
    stats = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, min({c}) AS mn, max({c}) AS mx, quantile_cont({c}, 0.05) AS p05, "
        f"quantile_cont({c}, 0.95) AS p95 FROM {fit}" for c in AUTO_LOG_CANDIDATES)
    values = "\nUNION ALL\n".join(
        f"SELECT num_date_time, '{c}' AS column_name, ln(1 + CASE WHEN {c} < 0 THEN 0 ELSE {c} END) AS value FROM r" for c in AUTO_LOG_CANDIDATES)
    return f"""
WITH r AS (SELECT DISTINCT num_date_time, {", ".join(AUTO_LOG_CANDIDATES)} FROM meter_readings),
s AS ({stats}),
chosen AS (
  SELECT column_name FROM s
  WHERE column_name = 'power_consumption' OR (mn >= 0 AND (p95 / (p05 + 1e-6) > 20 OR mx > 1000))),
v AS ({values})
SELECT v.* FROM v JOIN chosen USING (column_name)
"""


METER_AUTO_LOG_COLUMNS_SQL = _auto_log_sql()


def meter_time_series_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window time folds: the last ``k`` blocks of ``floor(n/(k+1))`` rows validate in turn."""
    from plinth.operators.splits import time_series_folds
    r = readings(spark, data_dir, ["num_date_time", "building_num", "date_text", "power_consumption"])
    r = r.where(F.col("power_consumption").isNotNull())
    return time_series_folds(r, [F.col("ts"), F.col("building_num")], k).select("num_date_time", "fold", "role")


METER_TIME_SERIES_FOLDS_SQL = """
WITH r AS (
  SELECT DISTINCT num_date_time, building_num, strptime(date_text, '%Y%m%d %H') AS ts
  FROM meter_readings WHERE power_consumption IS NOT NULL),
p AS (SELECT num_date_time, row_number() OVER (ORDER BY ts, building_num) - 1 AS pos, count(*) OVER () AS n FROM r),
f AS (SELECT p.*, fold, n // 6 AS b FROM p, range(0, 5) t(fold))
SELECT num_date_time, fold::INT AS fold,
       CASE WHEN pos >= n - (5 - fold) * b AND pos < n - (4 - fold) * b THEN 'valid' ELSE 'train' END AS role
FROM f WHERE pos < n - (4 - fold) * b
"""


# --------------------------------------------------------------------------- load transforms and scoring

def load_target_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ln(1 + max(y, 0))`` of the load and its inverse ``exp(.) - 1``."""
    r = collapse_repeats(read_table(spark, data_dir, "meter_readings", ["num_date_time", "power_consumption"]),
                         ["num_date_time"]).where(F.col("power_consumption").isNotNull())
    y_log = F.log1p(F.when(F.col("power_consumption") < 0, F.lit(0.0)).otherwise(F.col("power_consumption")))
    return r.select("num_date_time", y_log.alias("y_log")).withColumn("y_back", F.expm1("y_log"))


LOAD_TARGET_TRANSFORM_SQL = """
SELECT DISTINCT num_date_time, ln(1 + greatest(power_consumption, 0)) AS y_log,
       exp(ln(1 + greatest(power_consumption, 0))) - 1 AS y_back
FROM meter_readings WHERE power_consumption IS NOT NULL
"""




def meter_solar_hourly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's daily solar energy (kWh) spread over that day's readings by their sunshine share.

    Hours without sunshine get 0; a day whose sunshine sums to 0 (or is all missing) gives 0 to
    every hour. The daily totals and weight sums are partial aggregates joined back on
    (building, day).
    """
    from plinth.operators.timeseries import allocate_by_share
    r = read_table(spark, data_dir, "meter_readings", ["num_date_time", "building_num", "date_text", "sunshine", "solar"])
    r = collapse_repeats(r, ["num_date_time"]).withColumn("day", F.substring("date_text", 1, 8))
    day = r.groupBy("building_num", "day").agg(F.coalesce(F.sum("solar") / 3.6, F.lit(0.0)).alias("daily_solar_kwh"))
    j = r.join(day, ["building_num", "day"], "left").withColumn("_w", clip(F.col("sunshine"), 0.0, 1.0))
    out = allocate_by_share(j, ["building_num", "day"], "daily_solar_kwh", "_w", "solar_kwh_share")
    return out.select("num_date_time", "daily_solar_kwh", "solar_kwh_share")


METER_SOLAR_HOURLY_SHARE_SQL = """
WITH r AS (SELECT DISTINCT num_date_time, building_num, substr(date_text, 1, 8) AS day, sunshine, solar FROM meter_readings),
w AS (SELECT *, CASE WHEN sunshine < 0 THEN 0 WHEN sunshine > 1 THEN 1 ELSE sunshine END AS wt FROM r),
d AS (SELECT building_num, day, coalesce(sum(solar) / 3.6, 0) AS daily_solar_kwh, sum(wt) AS wsum FROM w GROUP BY ALL)
SELECT num_date_time, daily_solar_kwh,
       coalesce(CASE WHEN wsum > 0 THEN coalesce(wt, 0) / wsum END * daily_solar_kwh, 0) AS solar_kwh_share
FROM w JOIN d USING (building_num, day)
"""
