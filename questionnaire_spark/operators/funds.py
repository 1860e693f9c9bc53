"""What funds say now and said before: their completed questionnaires brought together.

A fund is the entity that a project asks about. Its answers are those of its completed
projects, each read from the newest archive that holds it. "Newest" among a fund's
projects means the latest completion date, none counting as oldest, then the higher id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas
from questionnaire_spark.operators import grids, ordering
from questionnaire_spark.operators.answers import (
    ANSWER_IDENTITY, ANSWER_KEY, latest_answer_rows, typed_columns,
)
from questionnaire_spark.operators.projects import filter_status
from questionnaire_spark.operators.snapshots import merge_snapshots

#: Orders the projects of a fund from oldest to newest (a null date comes first).
AGE = ("completed_at", "project_id")


def completed_projects(members: DataFrame) -> DataFrame:
    """project_id, entity_id, template_name, completed_at of each completed project."""
    return filter_status(merge_snapshots(members), "Completed").select(
        F.col("id").alias("project_id"), "entity_id", "template_name", "completed_at")


def completed_answers(members: DataFrame) -> DataFrame:
    """The latest answers of completed projects, with the fields of their project."""
    return latest_answer_rows(members).join(completed_projects(members), "project_id")


def last_answers(answers: DataFrame, by: list[str]) -> DataFrame:
    """Of the answers of one project to one question, the last by position, null or not."""
    fields = [c for c in answers.columns if c not in (*by, *ANSWER_IDENTITY)]
    return (answers.groupBy(*by, *ANSWER_IDENTITY)
            .agg(F.max_by(F.struct(*fields), F.struct("record_pos", "answer_pos")).alias("r"))
            .select(*by, *ANSWER_IDENTITY, "r.*"))


# ------------------------------------------------------------- track record

FIGURE = ("entity_id", "question_id", "row_label", "column_name")


def track_record(members: DataFrame, types: tuple[str, ...] = schemas.SERIES_TYPES) -> DataFrame:
    """One value per fund, question, row label and column of its history tables.

    The newest project that gives the figure decides it; an empty or non-numeric cell
    gives none. n_projects counts those that do, and ``restated`` tells whether their
    numbers differ. Both steps are aggregates that tasks begin before anything is
    moved, so a fund with very many figures is summed up where they are read.
    """
    series = completed_answers(members).where(F.col("response_type").isin(*types))
    cells = grids.grid_cells_of(series.select(
        *ANSWER_KEY, "project_id", "entity_id", "completed_at", "question_id", "table_data"))
    numbers = cells.withColumn("value_number", qf.plain_decimal(F.col("cell"))).where(
        F.col("value_number").isNotNull())
    place = F.struct("record_pos", "answer_pos", "row_pos", "column_pos")
    per_project = numbers.groupBy(*FIGURE, "project_id", "completed_at").agg(
        F.max_by("value_number", place).alias("value_number"))
    return (per_project.groupBy(*FIGURE)
            .agg(F.max_by(F.struct("value_number", "project_id"), F.struct(*AGE)).alias("newest"),
                 F.count(F.lit(1)).alias("n_projects"),
                 (F.min("value_number") != F.max("value_number")).alias("restated"))
            .select(*FIGURE, "newest.value_number", "newest.project_id", "n_projects", "restated"))


# ---------------------------------------------------------- current answers

def newest_answers(members: DataFrame) -> DataFrame:
    """One answer per fund, template and question, from the fund's newest completed project.

    An older project never stands in for a newest one without answers. The internal
    columns of the answers ride along, so that their tables can be read.
    """
    pair = ["entity_id", "template_name"]
    newest = (completed_projects(members).groupBy(*pair)
              .agg(F.max(F.struct(*AGE)).alias("n")).select(*pair, F.col("n.project_id").alias("project_id")))
    return last_answers(latest_answer_rows(members).join(newest, "project_id"),
                        [*pair, "project_id"])


def current_answers(members: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`newest_answers` with the name of each fund."""
    names = products.select(F.col("product_id").alias("entity_id"), F.col("name").alias("fund_name"))
    return newest_answers(members).join(names, "entity_id", "left")


CURRENT_COLUMNS = ("entity_id", "template_name", *ANSWER_IDENTITY, "project_id", "fund_name",
                   "response_type", "text", "value")


def year_on_year_answers(members: DataFrame) -> DataFrame:
    """Answers that differ between a fund's completed questionnaire and the one before it.

    Both on the same template, in order of age; projects without answers are passed over.
    """
    answers = last_answers(completed_answers(members).select(
        "project_id", "entity_id", "template_name", "completed_at", *ANSWER_IDENTITY,
        "record_pos", "answer_pos", "value", "table_data"),
        ["entity_id", "template_name", "project_id", "completed_at"])
    state = answers.select("project_id", *ANSWER_IDENTITY, F.struct(
        "value", qf.canonical_json(F.col("table_data")).alias("table")).alias("s"))
    by_age = Window.partitionBy("entity_id", "template_name").orderBy(*AGE)
    pairs = (answers.select("entity_id", "template_name", "project_id", "completed_at").distinct()
             .withColumn("prev_project_id", F.lag("project_id").over(by_age))
             .where(F.col("prev_project_id").isNotNull()).drop("completed_at"))
    newer = pairs.join(state, "project_id").withColumnRenamed("s", "new")
    older = pairs.join(state.withColumnRenamed("project_id", "prev_project_id"),
                       "prev_project_id").withColumnRenamed("s", "old")
    key = ["entity_id", "template_name", "project_id", "prev_project_id", *ANSWER_IDENTITY]
    lined = (newer.withColumn("old", F.lit(None).cast(older.schema["old"].dataType))
             .unionByName(older.withColumn("new", F.lit(None).cast(newer.schema["new"].dataType)))
             .groupBy(*key).agg(F.first("new", True).alias("new"), F.first("old", True).alias("old")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (lined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*key, "change", F.col("old.value").alias("old_value"),
                    F.col("new.value").alias("new_value")))


# -------------------------------------------------------------- peer ranks

NUMBER_TYPES = ("type_integer", "type_numeric", "type_percentage")
PEERS = ("asset_class", "template_name", *ANSWER_IDENTITY)


def peer_numbers(current: DataFrame, products: DataFrame) -> DataFrame:
    """The numeric ones of :func:`current_answers`, with the asset class of their fund."""
    classes = products.select(F.col("product_id").alias("entity_id"), "asset_class")
    number = F.coalesce(F.col("value_integer").cast("decimal(38,10)"), "value_number")
    return (typed_columns(current.where(F.col("response_type").isin(*NUMBER_TYPES)))
            .withColumn("number", number).where(F.col("number").isNotNull())
            .join(classes, "entity_id")
            .select("entity_id", *PEERS, "number"))


def peer_ranks(numbers: DataFrame) -> DataFrame:
    """Each number's rank and the median among its peers (equal in all of PEERS).

    The highest number ranks first, and equal numbers share a rank. A group may hold
    most of the rows, so none is ranked in one task: equal numbers are first counted
    together, the distinct ones are dealt out in their order, and running totals
    over all of them tell each how many stand above it in its own group.
    """
    counts = numbers.groupBy(*PEERS, "number").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("down", -F.col("number"))
    running = ordering.running_sum(counts, [*PEERS, "down"], "n", "upto")
    totals = running.groupBy(*PEERS).agg(F.sum("n").alias("n_funds"), F.max("upto").alias("last"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in PEERS]
    placed = running.alias("r").join(totals.alias("t"), same).select(
        *[F.col(f"r.{c}") for c in PEERS], "number", "n", "n_funds",
        (F.col("upto") - F.col("last") + F.col("n_funds")).alias("below"))
    first = F.col("below") - F.col("n")  # places before this number, counted from the highest

    def holds(place):
        return F.when((first < place) & (F.col("below") >= place), F.col("number"))

    low, high = ((F.col("n_funds") + k).cast("bigint") for k in (1, 2))
    medians = placed.groupBy(*PEERS).agg(
        ((F.max(holds(F.floor(low / 2))) + F.max(holds(F.floor(high / 2)))) / 2)
        .cast("double").alias("median"))
    ranks = placed.select(*PEERS, "number", "n_funds", (first + 1).alias("rank"))
    out = numbers
    for other, keys in ((ranks, [*PEERS, "number"]), (medians, [*PEERS])):
        named = other.select(*[F.col(k).alias(f"_{k}") for k in keys],
                             *[c for c in other.columns if c not in keys])
        out = out.join(named, qf.null_safe_equal([F.col(k) for k in keys],
                                                 [F.col(f"_{k}") for k in keys])
                       ).drop(*[f"_{k}" for k in keys])
    return out.select("entity_id", "template_name", *ANSWER_IDENTITY, "asset_class", "number",
                      "n_funds", "rank", "median")
