"""Continuous flattening of arriving response files into an append-only answers table.

Flattening is a per-member projection and ``posexplode``: it needs no state,
so the stream is a plain ``readStream -> transform -> writeStream`` into
Spark's Parquet file sink. The sink's commit log and the query checkpoint
give exactly-once output: a restarted query resumes after the last
committed batch, and a replayed batch's files are not committed twice.
Malformed members go to a quarantine table by a second query over the same
source, with its own checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from questionnaire_spark import schemas
from questionnaire_spark.operators.answers import flatten_answers
from questionnaire_spark.operators.records import malformed_members


def member_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Landed member files anywhere under ``source_dir`` read as a stream (declared schema)."""
    reader = (spark.readStream.schema(schemas.EXPORT_MEMBERS)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


@dataclass
class AnswerStreamPaths:
    answers: str
    malformed: str
    checkpoint: str


def start_answers_stream(members: DataFrame, paths: AnswerStreamPaths,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Start the answers and quarantine queries; returns both handles."""
    def start(df: DataFrame, out: str, name: str) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{paths.checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(out)
    return [start(flatten_answers(members), paths.answers, "answers"),
            start(malformed_members(members), paths.malformed, "malformed")]


def run_answers_stream(spark: SparkSession, source_dir: str, paths: AnswerStreamPaths,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has arrived, then return the answers table."""
    members = member_stream(spark, source_dir, max_files_per_trigger)
    for query in start_answers_stream(members, paths):
        query.awaitTermination()
    return spark.read.parquet(paths.answers)
