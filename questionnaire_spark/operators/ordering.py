"""Global ordinals and running totals without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.
These helpers number rows (or accumulate a value) in a global order the way
``zipWithIndex`` does, but on DataFrames: the input is range-partitioned on
the order, each partition works locally, and a table with one row per
partition supplies each partition's offset. Only that tiny table is ever
gathered, so the work spreads over all tasks however large the input is.

The partitioned intermediate is checkpointed so both of its uses (local
work and per-partition totals) see the very same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from questionnaire_spark.session import checkpoint_root


def _partitioned(df: DataFrame, order: list[str], value: str | None) -> DataFrame:
    ranged = df.repartitionByRange(*order)
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_pid = ranged.withColumn("_pid", F.spark_partition_id())
    local = (F.sum(F.col(value)) if value else F.count(F.lit(1))).over(w)
    out = with_pid.withColumn("_local", local)
    checkpoint_root(df.sparkSession)
    return out.checkpoint(eager=True)


def _offsets(local: DataFrame, value: str | None) -> DataFrame:
    total = F.sum(F.col(value)) if value else F.count(F.lit(1))
    totals = local.groupBy("_pid").agg(total.alias("_t"))
    # one row per partition: small enough for a single ordered pass
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select("_pid", (F.sum("_t").over(w) - F.col("_t")).alias("_off"))


def row_numbers(df: DataFrame, order: list[str], out: str = "row_no") -> DataFrame:
    """Add a 0-based, gap-free row number in the global order of ``order``."""
    local = _partitioned(df, order, None)
    offs = F.broadcast(_offsets(local, None))
    return (local.join(offs, "_pid")
            .withColumn(out, (F.col("_off") + F.col("_local") - 1).cast("bigint"))
            .drop("_pid", "_local", "_off"))


def running_sum(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add the running sum of ``value`` over rows up to and including each row."""
    local = _partitioned(df, order, value)
    offs = F.broadcast(_offsets(local, value))
    return (local.join(offs, "_pid")
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_off"))
