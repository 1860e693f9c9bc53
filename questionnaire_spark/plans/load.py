"""Loading what funds say now into tables for analysts: funds, holdings, questions, answers.

Each run writes one version of all four tables into a folder of its own. The answer table
is written last, and only its completion makes the version count, so a run that fails
midway leaves the tables of the run before as the current ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questionnaire_spark import schemas
from questionnaire_spark.operators import funds, grids
from questionnaire_spark.operators.answers import ANSWER_KEY
from questionnaire_spark.sinks.versions import VersionedTable


@dataclass
class FundData:
    """One version of the four tables."""

    funds: DataFrame
    holdings: DataFrame
    questions: DataFrame
    answers: DataFrame


def _tables(spark: SparkSession, root: str) -> dict[str, VersionedTable]:
    return {name: VersionedTable(spark, f"{root}/{name}")
            for name in ("funds", "holdings", "questions", "answers")}


def current_fund_data(spark: SparkSession, root: str) -> FundData | None:
    """The newest version that was loaded whole, or None."""
    stored = _tables(spark, root)
    version = stored["answers"].current_version()
    if version is None:
        return None
    return FundData(**{name: table.read(version) for name, table in stored.items()})


def load_fund_data(spark: SparkSession, members: DataFrame, products: DataFrame, root: str
                   ) -> FundData:
    """Write a new version of the fund data and return it.

    funds: one row per fund with answers. holdings: the cells of the loaded grid answers.
    questions: one row per question_id, with its text and type in the most recent
    project that answers it. answers: one row per fund, template and question.
    """
    stored = _tables(spark, root)
    # a run that failed midway may have left some of its tables
    version = 1 + max((table.current_version() for table in stored.values()
                       if table.versions()), default=-1)
    staged = VersionedTable(spark, f"{root}/staged")
    # every table comes from the same answers, which are parsed once
    staged.append_version(funds.current_answers(members, products))
    current = staged.read()

    stored["funds"].write(current.groupBy("entity_id").agg(
        F.first("fund_name").alias("fund_name"),
        F.count_distinct("project_id").alias("n_questionnaires"),
        F.count(F.lit(1)).alias("n_answers")), version)
    tables = current.where(F.col("response_type").isin(*schemas.GRID_TYPES))
    stored["holdings"].write(grids.grid_cells_of(tables.select(
        "entity_id", "template_name", *ANSWER_KEY, "project_id", "question_id", "table_data")),
        version)
    stored["questions"].write(current.groupBy("question_id").agg(
        F.max_by(F.struct("text", "response_type"), "project_id").alias("q"),
        F.count(F.lit(1)).alias("n_answers")).select("question_id", "q.*", "n_answers"), version)
    stored["answers"].write(current.select(*funds.CURRENT_COLUMNS), version)
    return current_fund_data(spark, root)
