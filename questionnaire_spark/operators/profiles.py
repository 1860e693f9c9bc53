"""Profiles and enrichments of the latest answers and the current listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas


def answers_by_firm(latest: DataFrame, snapshot: DataFrame, products: DataFrame,
                    firms: DataFrame) -> DataFrame:
    """Latest answers with their project's entity, product and firm.

    Three left joins on unique keys (snapshot id, product_id, firm_id), so
    every answer appears exactly once. The answer side is the large one: the
    product and firm listings are broadcast when AQE measures them small;
    the snapshot join shuffles on project id, and AQE splits the partition
    of a project with very many answers.
    """
    snap = snapshot.select(F.col("id").alias("project_id"), "entity_id")
    prods = products.select(F.col("product_id").alias("entity_id"),
                            F.col("name").alias("product_name"), "asset_class", "firm_id")
    firm_names = firms.select("firm_id", F.col("name").alias("firm_name"))
    return (latest.select("export_id", "member_pos", "record_pos", "answer_pos", "project_id",
                          "question_id", "value")
            .join(snap, "project_id", "left")
            .join(prods, "entity_id", "left")
            .join(firm_names, "firm_id", "left")
            .select("export_id", "member_pos", "record_pos", "answer_pos", "project_id",
                    "question_id", "value", "entity_id", "product_name", "asset_class",
                    "firm_id", "firm_name"))


def question_fill_rate(latest: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per (template, question): answers, and answers filled in (tables always count)."""
    snap = snapshot.select(F.col("id").alias("project_id"), "template_name")
    filled = ~qf.is_blank(F.col("value")) | F.col("response_type").isin(*schemas.TABLE_TYPES)
    return (latest.join(snap, "project_id", "left")
            .groupBy("template_name", "question_id")
            .agg(F.count(F.lit(1)).alias("n_answers"), F.count_if(filled).alias("n_filled")))


def approx_distinct_answers(latest: DataFrame) -> DataFrame:
    """Distinct value texts per question, told apart by a 64-bit hash.

    Small and large questions are counted alike in one pass. Only hashes are
    moved, each once per task, and a question's hashes are spread over all
    tasks, so one with very many answers does not end up in a single task.
    """
    values = latest.where(F.col("value").isNotNull())
    hashes = values.select("question_id", F.xxhash64("value").alias("hash")).distinct()
    return hashes.groupBy("question_id").agg(
        F.count(F.lit(1)).cast("double").alias("distinct_values"))


def listing_snapshot_mismatch(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Ids in both the current listing and the snapshot whose statuses disagree.

    Statuses compare trimmed and case-folded; two nulls agree, null differs
    from any value.
    """
    def norm(c):
        return F.lower(qf.python_trim(c))
    listing = current.select("id", F.col("status").alias("listing_status"), "pulled_at")
    snap = snapshot.select("id", F.col("status").alias("snapshot_status"))
    return (listing.join(snap, "id")
            .where(~norm(F.col("listing_status")).eqNullSafe(norm(F.col("snapshot_status"))))
            .select("id", "listing_status", "snapshot_status", "pulled_at"))
