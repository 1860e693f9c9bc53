"""Reading and writing the tables of document jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questionnaire_spark.session import new_run_dir


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def whole_text() -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col("text"), F.lit(""))


def frugal(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``step`` for mapInArrow, which returns Arrow's free memory after each batch.

    Python workers outlive their tasks. Without this each keeps the most that any
    step of a job has needed, beside what the present step needs.
    """
    def run(batches):
        for batch in step(batches):
            yield batch
            del batch
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()
    return run


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write a table to a new folder of the shared storage and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what is stored,
    and the planner knows the size of what it reads.
    """
    path = new_run_dir(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
