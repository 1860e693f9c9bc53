"""Loading the whole response history from the single JSON file that the service hands out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas
from questionnaire_spark.operators.answers import answer_rows
from questionnaire_spark.operators.records import typed_response_record, with_records
from questionnaire_spark.session import new_run_dir
from questionnaire_spark.sinks.versions import VersionedTable
from questionnaire_spark.sources import json_documents

ANSWER_SCHEMA = ("record_pos bigint, answer_pos int, project_id bigint, entity_name string, "
                 "section_id bigint, section_name string, subsection_id bigint, "
                 "subsection_name string, sequence_id bigint, question_id bigint, "
                 "response_type string, text string, value string")
REJECT_SCHEMA = "record_pos bigint, project_id string"


@dataclass
class HistoryTables:
    """The answers of the last complete load, and all loads' records without a usable project."""

    spark: SparkSession
    root: str

    @property
    def answers(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/answers")

    @property
    def rejects(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/rejects")


def numbered_records(spark: SparkSession, path: str, range_bytes: int | None = None) -> DataFrame:
    """The records of a JSON array of response records: record_pos and ``rec``.

    The document may be larger than the memory of any task. A record's position is its
    number within its byte range plus the records of all ranges before it, so no task
    counts them all. A document that is missing, cut off or no array of objects raises.
    """
    document = json_documents.find_document(spark, path)
    if document is None:
        raise FileNotFoundError(path)
    opening, parts = json_documents.document_parts(
        spark, document, range_bytes or json_documents.RANGE_BYTES)
    if opening != "[":
        raise ValueError(f"{path} is not an array of records")
    folder = new_run_dir(spark, "history-parts")
    parts.write.parquet(folder)
    parts = spark.read.schema(parts.schema).parquet(folder)
    # one row per byte range
    before = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("k").agg(F.count(F.lit(1)).alias("own")).select(
        "k", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("start"))
    texts = parts.join(F.broadcast(starts), "k").select(
        (F.col("start") + F.col("n")).alias("record_pos"),
        F.concat(F.lit("["), "text", F.lit("]")).alias("_text"))
    return with_records(texts, "responses").select("record_pos", F.coalesce(
        F.get("_parsed", F.lit(0)), F.raise_error(F.concat(
            F.lit("not a response record: "), F.substring("_text", 1, 100)))
        .cast(schemas.RESPONSE_RECORD_JSON)).alias("rec"))


def load_response_history(spark: SparkSession, path: str, root: str,
                          range_bytes: int | None = None) -> DataFrame:
    """Write one row per answer of the document as a new version, and return it.

    Records without an integer project_id go to the rejects and keep their place in the
    count. If the document cannot be read, the job fails and the tables stay as they were.
    """
    tables = HistoryTables(spark, root)
    records = numbered_records(spark, path, range_bytes)
    # both tables are made from the records, which are stored rather than parsed for each
    folder = new_run_dir(spark, "history-records")
    records.write.parquet(folder)
    records = spark.read.schema(records.schema).parquet(folder)
    # record fields of landed archives that a document does not have
    placed = records.select(*[F.lit(None).cast(kind).alias(name) for name, kind in (
        ("export_id", "bigint"), ("archive", "string"), ("member", "string"), ("member_pos", "int"))],
        "record_pos", *typed_response_record())
    good = placed.where(F.col("project_id").isNotNull())
    version = tables.answers.append_version(answer_rows(good).select(
        *[name for name in ANSWER_SCHEMA.replace(",", "").split()[::2]]))
    tables.rejects.write(records.where(qf.strict_integer(F.col("rec.project_id")).isNull())
                         .select("record_pos", "rec.project_id"), version)
    return tables.answers.read(version, schema=ANSWER_SCHEMA)
