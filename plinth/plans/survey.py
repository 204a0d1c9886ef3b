"""Health-survey jobs: blood-pressure bands, answer encoding, folds, imputation and stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.encoding import map_values
from plinth.operators.rows import materialize, shuffled
from plinth.operators.splits import kfold
from plinth.sources.tables import read_table

# Lower bounds (inclusive) of severity bands 1..4 for systolic and diastolic pressure.
SYSTOLIC_CUTS = [120, 140, 160, 180]
DIASTOLIC_CUTS = [80, 90, 100, 120]
# Ordinal codes of the survey's categorical answers.
ACTIVITY_CODES = {"light": 0, "moderate": 1, "intense": 2}
SMOKE_CODES = {"non-smoker": 0, "ex-smoker": 1, "current-smoker": 2}
EDU_CODES = {"high school diploma": 0, "bachelors degree": 1, "graduate degree": 2}
SLEEP_LEVELS = {"normal": "sleep_normal", "sleep difficulty": "sleep_difficulty", "oversleeping": "sleep_over"}


def survey(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "health_survey", cols)


def band(c, cuts: list[int]):
    """0-4 band from ascending inclusive lower bounds; null gives 0."""
    out = F.lit(0)
    for i, cut in enumerate(cuts):
        out = F.when(c >= cut, F.lit(i + 1)).otherwise(out)
    return F.coalesce(out, F.lit(0))


def survey_blood_pressure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The higher of the systolic and diastolic severity bands per respondent."""
    s = survey(spark, data_dir, ["ID", "systolic_blood_pressure", "diastolic_blood_pressure"])
    return s.select("ID", F.greatest(band(F.col("systolic_blood_pressure"), SYSTOLIC_CUTS),
                                     band(F.col("diastolic_blood_pressure"), DIASTOLIC_CUTS)).cast("int").alias("band"))


def _band_sql(c: str, cuts: list[int]) -> str:
    return "CASE " + " ".join(f"WHEN {c} >= {cut} THEN {len(cuts) - i}" for i, cut in enumerate(reversed(cuts))) + " ELSE 0 END"


SURVEY_BLOOD_PRESSURE_BAND_SQL = f"""
SELECT ID, greatest({_band_sql('systolic_blood_pressure', SYSTOLIC_CUTS)},
                    {_band_sql('diastolic_blood_pressure', DIASTOLIC_CUTS)})::INT AS band
FROM health_survey
"""


def encode_answers(s: DataFrame) -> DataFrame:
    """Ordinal codes (-1 for unmapped education), the male flag and sleep-pattern one-hot columns."""
    return s.withColumns({
        "activity_code": map_values(F.col("activity"), ACTIVITY_CODES).cast("int"),
        "smoke_code": map_values(F.col("smoke_status"), SMOKE_CODES).cast("int"),
        "edu_code": map_values(F.col("edu_level"), EDU_CODES, default=-1).cast("int"),
        "gender_m": (F.coalesce(F.col("gender") == "M", F.lit(False))).cast("int"),
        **{name: F.coalesce(F.col("sleep_pattern") == F.lit(level), F.lit(False)).cast("int")
           for level, name in SLEEP_LEVELS.items()},
    })


def survey_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal maps and one-hot columns for the survey's categorical answers."""
    e = encode_answers(survey(spark, data_dir))
    return e.select("ID", F.col("activity_code").alias("activity"), F.col("smoke_code").alias("smoke_status"),
                    F.col("edu_code").alias("edu_level"), "gender_m", "sleep_normal", "sleep_difficulty", "sleep_over")


def _case_sql(c: str, mapping: dict, default: str = "NULL") -> str:
    return "CASE " + " ".join(f"WHEN {c} = '{k}' THEN {v}" for k, v in mapping.items()) + f" ELSE {default} END"


SURVEY_ENCODE_SQL = f"""
SELECT ID, ({_case_sql('activity', ACTIVITY_CODES)})::INT AS activity,
       ({_case_sql('smoke_status', SMOKE_CODES)})::INT AS smoke_status,
       ({_case_sql('edu_level', EDU_CODES, '-1')})::INT AS edu_level,
       coalesce(gender = 'M', false)::INT AS gender_m,
       coalesce(sleep_pattern = 'normal', false)::INT AS sleep_normal,
       coalesce(sleep_pattern = 'sleep difficulty', false)::INT AS sleep_difficulty,
       coalesce(sleep_pattern = 'oversleeping', false)::INT AS sleep_over
FROM health_survey
"""


def survey_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled respondents in ``k`` shuffled near-equal folds (order by SHA-256 of '<seed>:<ID>')."""
    s = survey(spark, data_dir, ["ID", "stress_score"]).where(F.col("stress_score").isNotNull())
    return kfold(s.select("ID"), "ID", k, seed).select("ID", "fold")


SURVEY_KFOLD_SQL = """
WITH l AS (SELECT ID, row_number() OVER (ORDER BY sha256('42:' || ID), ID) - 1 AS pos, count(*) OVER () AS n
           FROM health_survey WHERE stress_score IS NOT NULL),
q AS (SELECT *, n // 5 AS q, n % 5 AS r FROM l)
SELECT ID, (CASE WHEN pos < r * (q + 1) THEN pos // (q + 1) ELSE r + (pos - r * (q + 1)) // greatest(q, 1) END)::INT AS fold
FROM q
"""


# --------------------------------------------------------------------------- imputation and stacking

# Inputs of the working-hours model: body measures and the encoded activity and smoking answers.
WORK_FEATURES = ["age", "height", "weight", "cholesterol", "glucose", "bone_density", "activity_code", "smoke_code"]
# Inputs of the stress models.
STRESS_FEATURES = ["age", "height", "weight", "cholesterol", "glucose", "bone_density", "systolic_blood_pressure",
                   "diastolic_blood_pressure", "bp_band", "activity_code", "smoke_code", "edu_code", "gender_m",
                   "sleep_normal", "sleep_difficulty", "sleep_over", "mean_working"]
STRESS_LEARNERS = ("ridge", "gbt", "forest")


def impute_mean_working(s: DataFrame, seed: int = 42, max_iter: int = 40) -> DataFrame:
    """Encode the answers and fill missing ``mean_working`` from a boosted model, clipped to [0, 12]."""
    from plinth.operators.imputation import model_impute
    from plinth.operators.stacking import gbt_learner
    e = encode_answers(s).withColumns({c: F.coalesce(F.col(c), F.lit(-1)) for c in ("activity_code", "smoke_code")})
    return model_impute(e, "mean_working", WORK_FEATURES, gbt_learner(max_iter=max_iter, max_depth=3, seed=seed),
                        0.0, 12.0)


def survey_model_impute(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """``mean_working`` per respondent: the answer where given, otherwise the model's estimate."""
    s = survey(spark, data_dir, ["ID", "gender", "age", "height", "weight", "cholesterol", "glucose", "bone_density",
                                 "activity", "smoke_status", "sleep_pattern", "edu_level", "mean_working"])
    return impute_mean_working(s, seed).select("ID", F.col("mean_working").cast("double"))


def stress_features(s: DataFrame, seed: int = 42) -> DataFrame:
    """Encoded answers, the pressure band, imputed working hours; missing pressures take the band floor."""
    e = impute_mean_working(s, seed)
    e = e.withColumn("bp_band", F.greatest(band(F.col("systolic_blood_pressure"), SYSTOLIC_CUTS),
                                           band(F.col("diastolic_blood_pressure"), DIASTOLIC_CUTS)))
    return e.withColumns({
        "systolic_blood_pressure": F.coalesce(F.col("systolic_blood_pressure").cast("double"), F.lit(float(SYSTOLIC_CUTS[0]))),
        "diastolic_blood_pressure": F.coalesce(F.col("diastolic_blood_pressure").cast("double"), F.lit(float(DIASTOLIC_CUTS[0]))),
        **{c: F.col(c).cast("double") for c in STRESS_FEATURES
           if c not in ("systolic_blood_pressure", "diastolic_blood_pressure")}})


def stress_learners(seed: int):
    from plinth.operators.stacking import forest_learner, gbt_learner, ridge_learner
    return {"ridge": ridge_learner(1.0), "gbt": gbt_learner(max_iter=30, max_depth=3, seed=seed),
            "forest": forest_learner(num_trees=50, max_depth=5, seed=seed)}


def stacked_stress(features: DataFrame, out: str, seed: int = 42, k: int = 5) -> tuple[DataFrame, dict]:
    """Five-fold base models and a ridge stack over a prepared feature frame.

    Writes every prediction (out-of-fold per base model and stack, test rows with fold null)
    to ``out/predictions`` and returns them with the out-of-fold MAE per model and of the mean.
    """
    from plinth.operators.stacking import stacked_oof
    features = materialize(features)
    labelled = features.where(F.col("stress_score").isNotNull())
    folds = kfold(labelled.select("ID"), "ID", k, seed).select("ID", "fold")
    train = labelled.join(shuffled(folds), "ID")
    test = features.where(F.col("stress_score").isNull())
    res = stacked_oof(train, test, "ID", "fold", k, STRESS_FEATURES, "stress_score", stress_learners(seed))
    res.write.mode("overwrite").parquet(f"{out}/predictions")
    preds = features.sparkSession.read.parquet(f"{out}/predictions")
    oof = preds.where(F.col("fold").isNotNull()).join(labelled.select("ID", "stress_score"), "ID")
    mae = {f"oof_mae_{r['model']}": r["mae"] for r in
           oof.groupBy("model").agg(F.avg(F.abs(F.col("prediction") - F.col("stress_score"))).alias("mae")).collect()}
    mean = labelled.agg(F.avg("stress_score")).first()[0]
    mae["oof_mae_mean"] = labelled.agg(F.avg(F.abs(F.col("stress_score") - F.lit(mean)))).first()[0]
    return preds, mae


def stress_stacking_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42,
                        k: int = 5) -> DataFrame:
    """Stress score for every unlabelled respondent from a stack of five-fold base models.

    Stores out-of-fold and test predictions per model, appends the seed and out-of-fold MAE
    to the run log and writes the submission CSV. Returns ``(ID, stress_score)`` in [0, 1].
    """
    from plinth.session import output_dir
    from plinth.sources.files import append_run_metrics, write_csv
    out = out_dir or output_dir(spark, "stress_stacking_job")
    preds, mae = stacked_stress(stress_features(survey(spark, data_dir), seed), out, seed, k)
    append_run_metrics(spark, f"{out}/runs", "stress_stacking_job", seed,
                       {"folds": k, "learners": list(STRESS_LEARNERS), "meta": "ridge"}, mae)
    result = preds.where((F.col("model") == "stack") & F.col("fold").isNull()).select(
        "ID", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("stress_score"))
    write_csv(result, f"{out}/submission")
    return result
