"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark.llm.tables import stored


def connect(links: DataFrame) -> DataFrame:
    """(id, component) for each id in ``links`` (a, b): the smallest id that it is linked with.

    Every round each id takes the smallest component among its neighbours, and
    then that component's own, so long chains shorten by half at least. Each
    round is stored, and nothing but the number of changes reaches the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    known = stored(both.groupBy(F.col("a").alias("id"))
                   .agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = (both.join(known.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        next_ = (known.join(near, "id")
                 .select("id", "component", F.least("component", "near").alias("next")))
        jump = known.select(F.col("id").alias("next"), F.col("component").alias("after"))
        moved = stored(next_.join(jump, "next")
                       .select("id", F.col("component").alias("before"),
                               F.least("next", "after").alias("component")), "components")
        known = moved.select("id", "component")
        if moved.where("component < before").isEmpty():
            return known
