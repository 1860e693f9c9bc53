"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables) and works on all that the one before kept.
All but the last give back the columns of ``docs``. ``tables`` is the folder of
the landed tables, in which the first stage finds its labels. A column value may
be null in any stage; rows without a doc_id pass the filters, whose decisions are
told by doc_id, and rows that repeat a doc_id are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questionnaire_spark.llm.exact_dedup import find_duplicates
from questionnaire_spark.llm.ngram_join import link_documents
from questionnaire_spark.llm.packing import pack_documents
from questionnaire_spark.llm.personal_data import find_personal_data, masked_text
from questionnaire_spark.llm.queries import tokenizer_file
from questionnaire_spark.llm.tables import documents, stored
from questionnaire_spark.llm.toxicity import score_toxicity


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``, which is stored first so that its size is known."""
    return docs.join(stored(dropped.select("doc_id"), "dropped"), "doc_id",
                     "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the nearest labelled examples do not call toxic."""
    scores = score_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return without(docs, scores.where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return without(docs, find_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that high similarity connects."""
    return without(docs, link_documents(docs).where("component_id < doc_id"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, personal data replaced by its kind; n_chars follows the new text."""
    # under other names, since the search adds columns of its own
    held = {c: f"_held_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    found = find_personal_data(docs.withColumnsRenamed(held))
    masked = found.withColumn("text", masked_text(F.col("text"), F.col("spans")))
    if "n_chars" in held:
        masked = masked.withColumn(held["n_chars"], F.when(
            F.size("spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
            .otherwise(F.col(held["n_chars"])))
    return masked.select(*[F.col(held.get(c, c)).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The places of all documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("ngram_join", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Packed sequences of the documents in ``tables``; each stage's result is stored."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
