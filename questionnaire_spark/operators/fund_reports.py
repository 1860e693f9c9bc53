"""Reports over what funds say now: returns, common holdings, gaps, word search, wide tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas
from questionnaire_spark.functions.core import WHITE_SPACE
from questionnaire_spark.operators import funds, grids
from questionnaire_spark.operators.answers import ANSWER_IDENTITY
from questionnaire_spark.session import checkpoint_root


def _kept(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder, so that several uses parse the files once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


# ------------------------------------------------------------- performance

SERIES = ("entity_id", "question_id", "row_label")


def fund_performance(members: DataFrame) -> DataFrame:
    """Total and annual return, volatility and worst fall of each yearly return series.

    Only columns headed by a year of four digits count, and of those the unbroken run that
    ends with the newest. All figures are percentages; a return below -100 counts as -100.
    A series has one value for each year, so its list stays short however many funds there are.
    """
    years = funds.track_record(members, ("type_returntable",)).where(
        F.col("column_name").rlike(r"\A[0-9]{4}\z"))
    rate = F.greatest(F.col("value_number").cast("double"), F.lit(-100.0))
    series = years.groupBy(*SERIES).agg(F.sort_array(F.collect_list(F.struct(
        F.col("column_name").cast("int").alias("year"), rate.alias("rate")))).alias("all"))
    # without a gap up to the newest year, years and places are equally far from the end
    run = series.withColumn("run", F.filter("all", lambda y, k: (
        F.element_at("all", -1)["year"] - y["year"] == F.size("all") - 1 - k)))
    rates, count = F.transform("run", lambda y: y["rate"]), F.size("run")

    def fold(start: float, step) -> Column:
        return F.aggregate(rates, F.lit(start), step)

    growth = fold(1.0, lambda level, r: level * (1 + r / 100))
    mean = fold(0.0, lambda total, r: total + r) / count
    squares = F.aggregate(rates, F.lit(0.0), lambda total, r: total + (r - mean) * (r - mean))
    # how far the investment stands below its highest level, and the farthest it ever stood
    below = F.aggregate(
        rates, F.struct(F.lit(1.0).alias("now"), F.lit(1.0).alias("least")),
        lambda s, r: F.struct(
            F.least(F.lit(1.0), s["now"] * (1 + r / 100)).alias("now"),
            F.least(s["least"], s["now"] * (1 + r / 100)).alias("least")))
    only = F.when(count == 1, F.element_at(rates, 1))
    return run.select(
        *SERIES, F.element_at("run", 1)["year"].alias("first_year"),
        F.element_at("run", -1)["year"].alias("last_year"),
        F.coalesce(only, (growth - 1) * 100).alias("total_return"),
        F.coalesce(only, (F.pow(growth, 1 / count) - 1) * 100).alias("annual_return"),
        F.when(count > 1, F.sqrt(squares / (count - 1))).alias("volatility"),
        ((1 - below["least"]) * 100).alias("max_drawdown"))


# ---------------------------------------------------------------- holdings

def asset_name(label: Column) -> Column:
    """A row label as the name of an asset: trimmed, single spaces, lower case."""
    return F.lower(qf.python_trim(F.regexp_replace(label, f"{WHITE_SPACE}+", " ")))


def shared_holdings(members: DataFrame, products: DataFrame) -> DataFrame:
    """Assets in the current grids of two funds or more, with each fund that holds them."""
    tables = funds.newest_answers(members).where(F.col("response_type").isin(*schemas.GRID_TYPES))
    rows = grids.table_rows(tables.select("entity_id", "table_data"))
    held = _kept(rows.where(F.exists("headers", lambda h: h.isNotNull()))
                 .select(asset_name(F.col("row_label")).alias("asset"), "entity_id")
                 .where("asset != ''").distinct())
    firms = products.select(F.col("product_id").alias("entity_id"), "firm_id").distinct()
    shared = (held.join(firms, "entity_id", "left").groupBy("asset")
              .agg(F.count_distinct("entity_id").alias("n_funds"),
                   F.count_distinct("firm_id").alias("n_firms")).where("n_funds > 1"))
    return held.join(shared, "asset").select("asset", "entity_id", "n_funds", "n_firms")


# -------------------------------------------------------------------- gaps

def unanswered_questions(members: DataFrame) -> DataFrame:
    """Questions that a completed questionnaire leaves open although its template asks them.

    A template asks what any of its questionnaires has. A question is open when it is absent
    or its last answer is blank; answers that are tables are never blank. n_filled tells how
    many questionnaires of the template fill it.
    """
    whole = ["project_id", "entity_id", "template_name"]
    answers = funds.last_answers(funds.completed_answers(members).select(
        *whole, *ANSWER_IDENTITY, "record_pos", "answer_pos", "response_type", "value"), whole)
    table = F.coalesce(F.col("response_type").isin(*schemas.TABLE_TYPES), F.lit(False))
    # within structs, nulls are equal
    state = _kept(answers.select(
        *whole, F.struct("template_name").alias("template"),
        F.struct(*ANSWER_IDENTITY).alias("question"),
        (table | ~qf.is_blank(F.col("value"))).alias("filled")))
    asked = state.groupBy("template", "question").agg(F.count_if("filled").alias("n_filled"))
    due = state.select(*whole, "template").distinct().join(asked, "template")
    return (due.join(state.select("project_id", "question", "filled"),
                     ["project_id", "question"], "left")
            .where(~F.coalesce("filled", F.lit(False)))
            .select(*whole, "question.*",
                    F.when(F.col("filled").isNull(), "absent").otherwise("blank").alias("reason"),
                    "n_filled"))


# ------------------------------------------------------------------ search

TEXT_TYPES = ("type_text", "type_textmultiline")


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def search_answers(members: DataFrame, products: DataFrame, text: str) -> DataFrame:
    """Current free-text answers that hold a word of ``text``, scored by relevance (BM25).

    Words match whole. Rare words, repeated words and short answers score higher. Every hit
    is returned; order by ``score`` for a ranking.
    """
    spark = members.sparkSession
    terms = spark.range(1).select(F.array_sort(F.array_distinct(words(F.lit(text))))).first()[0]
    current = funds.current_answers(members, products).where(F.col("response_type").isin(*TEXT_TYPES))
    shown = ["entity_id", "template_name", *ANSWER_IDENTITY, "project_id", "fund_name", "value"]
    split = current.select(*shown, words(F.col("value")).alias("words")).where(F.size("words") > 0)
    often = [F.size(F.filter("words", F.lit(t).__eq__)).alias(f"often_{k}")
             for k, t in enumerate(terms)]
    counted = split.select(*shown, F.size("words").alias("n_words"), *often)
    found = [F.col(f"often_{k}") > 0 for k in range(len(terms))]
    matched = sum((f.cast("int") for f in found), F.lit(0))
    # answers without a hit stay for their number and length, without their text
    counted = _kept(counted.withColumn("n_matched", matched)
                    .withColumn("value", F.when(F.col("n_matched") > 0, F.col("value"))))
    answers, mean, *holding = counted.agg(
        F.count(F.lit(1)), F.avg("n_words"), *[F.count_if(f) for f in found]).first()
    length = 0.3 + 0.9 * F.col("n_words") / F.lit(mean)
    score = sum((F.log(F.lit(1 + (answers - d + 0.5) / (d + 0.5)))
                 * 2.2 * F.col(f"often_{k}") / (F.col(f"often_{k}") + length)
                 for k, d in enumerate(holding)), F.lit(0.0))
    return counted.where("n_matched > 0").select(*shown, "n_matched", score.alias("score"))


# -------------------------------------------------------------- wide table

def questionnaire_wide(members: DataFrame, products: DataFrame, template: str) -> DataFrame:
    """One row per fund with its current answers on one template, a column per question.

    Columns are named after section, subsection, sequence and question id, and are in that
    order; each carries the question's text as its comment. Tables are given as JSON. Only
    the list of the template's questions reaches the driver.
    """
    ids = F.array_join(F.array(*[F.col(c).cast("string") for c in ANSWER_IDENTITY]), "_", "none")
    current = _kept(funds.current_answers(members, products)
                    .where(F.col("template_name") == template)
                    .select("entity_id", "fund_name", "project_id", *ANSWER_IDENTITY, "text",
                            F.concat(F.lit("q_"), ids).alias("question"),
                            F.coalesce("value", "table_data").alias("answer")))
    questions = (current.groupBy("question", *ANSWER_IDENTITY)
                 .agg(F.max_by("text", "project_id").alias("text"))
                 .orderBy(*ANSWER_IDENTITY).collect())
    wide = (current.groupBy("entity_id", "fund_name", "project_id")
            .pivot("question", [q["question"] for q in questions]).agg(F.first("answer")))
    return wide.select("entity_id", "fund_name", "project_id", *[
        F.col(q["question"]).alias(q["question"], metadata={"comment": q["text"] or ""})
        for q in questions])
