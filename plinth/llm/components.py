"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.session import require_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with its ``component``, the smallest node that it reaches.

    ``links`` has the columns ``a`` and ``b``. Each round every node takes the smallest label among its
    own and its neighbours', and then the label of that label, so long chains shrink fast.
    """
    require_checkpoint_dir(links.sparkSession)
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.select(F.explode(ways).alias("way")).select("way.*").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, F.col("node") == F.col("a"))
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("next")))
        onward = labels.select(F.col("node").alias("next"), F.col("component").alias("after"))
        moved = lower.join(onward, "next").select("node", "old", F.col("after").alias("component")).checkpoint()
        labels = moved.drop("old")
        if moved.where("component <> old").isEmpty():
            return labels
