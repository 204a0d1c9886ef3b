"""Restartable scoring of impression files with a fixed fitted state.

Each micro-batch is scored and written to its own folder, named by batch id, with overwrite:
a batch replayed after a failure replaces its own output, and the checkpoint records which
files were consumed, so a stop and restart yields every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.session import output_dir
from plinth.sources.files import path_exists
from plinth.sources.tables import table_path
from plinth.streaming.files import file_stream, run_available


def score_batch(batch: DataFrame, design, model) -> DataFrame:
    """Score unlabelled rows of one batch; unscorable rows get 0.5 and ``flagged = true``."""
    from plinth.operators.models import positive_probability
    unl = batch.where(F.col("clicked").isNull())
    scored = positive_probability(model, design.transform(unl))
    ok = F.col("prob").isNotNull() & ~F.isnan("prob") & (F.col("prob") >= 0) & (F.col("prob") <= 1)
    return scored.select("ID", F.when(ok, F.col("prob")).otherwise(F.lit(0.5)).alias("prob"), (~ok).alias("flagged"))


def fit_or_load_click_state(spark: SparkSession, data_dir: str, state_dir: str, max_iter: int = 20, seed: int = 42):
    """Fit the cleaning state, category codes and model on labelled rows once; later runs load all three.

    The marker file that ends a complete save tells whether there is a state to load.
    """
    from pyspark.ml import PipelineModel

    from plinth.operators.models import fit_gbt_classifier
    from plinth.plans.clicks import ClickDesign, MODEL_INPUTS, impressions, labelled, positive_weight
    if path_exists(spark, f"{state_dir}/complete"):
        return ClickDesign.load(spark, f"{state_dir}/design"), PipelineModel.load(f"{state_dir}/model")
    lab = labelled(impressions(spark, data_dir, ["ID", "clicked", *MODEL_INPUTS]))
    design = ClickDesign(lab)
    design.save(f"{state_dir}/design")
    design = ClickDesign.load(spark, f"{state_dir}/design")
    w = positive_weight(lab)
    x = design.transform(lab).withColumns({
        "label": F.col("clicked").cast("double"),
        "weight": F.when(F.col("clicked") == 1, F.lit(w)).otherwise(F.lit(1.0))})
    model = fit_gbt_classifier(x, design.features, "label", "weight", max_iter=max_iter, seed=seed)
    model.write().overwrite().save(f"{state_dir}/model")
    spark.range(1).write.mode("overwrite").parquet(f"{state_dir}/complete")
    return design, model


def impression_scoring_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              bytes_per_batch: int = 8 << 30) -> DataFrame:
    """Score impression files as they arrive and return the sink's rows (ID, prob, flagged).

    Rerunning with the same ``out_dir`` resumes from the checkpoint: files already consumed
    are skipped and no row is written twice.
    """
    out = out_dir or output_dir(spark, "impression_scoring_stream")
    design, model = fit_or_load_click_state(spark, data_dir, f"{out}/state")
    sink = f"{out}/sink"

    def write(batch: DataFrame, batch_id: int) -> None:
        score_batch(batch, design, model).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    stream = file_stream(spark, table_path(data_dir, "impressions"), bytes_per_batch)
    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/checkpoint"))
    return spark.read.parquet(sink).select("ID", "prob", "flagged")
