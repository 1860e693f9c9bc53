"""Project listing pulls: typing, the current project list and its selections."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas
from questionnaire_spark.operators import ordering

LISTING_COLUMNS = ("pull_id", "pulled_at", "record_pos", "id", "entity_id", "entity_name",
                   "template_name", "status", "created_at", "started_at", "completed_at",
                   "custom_fields")


def _typed_listing(listing: DataFrame) -> DataFrame:
    return listing.select(
        "pull_id", "pulled_at", "record_pos",
        qf.strict_integer(F.col("id")).alias("id"),
        qf.strict_integer(F.col("entity_id")).alias("entity_id"),
        "entity_name", "template_name", "status",
        qf.leading_date(F.col("created_at")).alias("created_at"),
        qf.leading_date(F.col("started_at")).alias("started_at"),
        qf.leading_date(F.col("completed_at")).alias("completed_at"),
        "custom_fields")


def listing_typed(listing: DataFrame) -> DataFrame:
    """Landed listing rows typed by the declared schema; rows with a bad id left out."""
    return _typed_listing(listing).where(F.col("id").isNotNull()).select(*LISTING_COLUMNS)


def listing_rejects(listing: DataFrame) -> DataFrame:
    """The quarantine side of :func:`listing_typed`: rows whose id is not an integer, as landed."""
    return listing.where(qf.strict_integer(F.col("id")).isNull())


def current_projects(listing: DataFrame) -> DataFrame:
    """For each project id, its most recent listing row.

    Latest ``pulled_at`` wins (pulls can land out of pull_id order), ties go
    to the higher pull_id and then record_pos. A grouped ``max_by``: each
    task keeps one candidate per id before the shuffle, so an id listed in
    every pull costs no more than any other.
    """
    typed = listing_typed(listing)
    row = F.struct(*[c for c in LISTING_COLUMNS])
    order = F.struct("pulled_at", "pull_id", "record_pos")
    return (typed.groupBy("id").agg(F.max_by(row, order).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in LISTING_COLUMNS]))


def project_view(df: DataFrame) -> DataFrame:
    return df.select(*schemas.PROJECT_COLUMNS)


def filter_template(projects: DataFrame, template: str | None) -> DataFrame:
    """Projects on one template, matched exactly; a null template selects null templates."""
    return projects.where(F.col("template_name").eqNullSafe(F.lit(template)))


def status_list(statuses: str | list[str]) -> list[str]:
    """Statuses given as a list or a comma-separated text, trimmed and lower-cased."""
    parts = statuses.split(",") if isinstance(statuses, str) else list(statuses)
    return [p.strip().lower() for p in parts if p.strip()]


def filter_status(projects: DataFrame, statuses: str | list[str]) -> DataFrame:
    """Projects whose trimmed status equals one of the statuses, case ignored."""
    wanted = status_list(statuses)
    return projects.where(F.lower(qf.python_trim(F.col("status"))).isin(*wanted))


def _as_date(d: str | date | None):
    if d is None:
        return None
    return F.lit(d if isinstance(d, date) else date.fromisoformat(d))


def filter_dates(projects: DataFrame, date_type: str = "created_at",
                 lo: str | date | None = None, hi: str | date | None = None) -> DataFrame:
    """Projects whose chosen date falls in an inclusive window; either side may be open."""
    if date_type not in ("created_at", "started_at", "completed_at"):
        raise ValueError(f"unknown date column {date_type!r}")
    c = F.col(date_type)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= _as_date(lo))
    if hi is not None:
        cond = cond & (c <= _as_date(hi))
    return projects.where(cond)


def trailing_window(as_of: str | date, days: int = 365) -> tuple[date, date]:
    """The sync's request window: ``as_of`` minus ``days`` through ``as_of``."""
    end = as_of if isinstance(as_of, date) else date.fromisoformat(as_of)
    return end - timedelta(days=days), end


def trailing_year_completed(projects: DataFrame, as_of: str | date) -> DataFrame:
    """Completed projects (status trimmed, case ignored) completed in the trailing year."""
    lo, hi = trailing_window(as_of)
    return filter_dates(filter_status(projects, "Completed"), "completed_at", lo, hi)


def status_counts(projects: DataFrame) -> DataFrame:
    """Number of projects per exact (template_name, status); nulls group together."""
    return projects.groupBy("template_name", "status").agg(
        F.count(F.lit(1)).alias("n_projects"))


def response_paths(projects: DataFrame) -> DataFrame:
    """Each project's response-file path inside an export archive."""
    return projects.select("id", "entity_name",
                           qf.response_path(F.col("id"), F.col("entity_name")).alias("path"))


def id_batches(projects: DataFrame, batch_size: int = 500) -> DataFrame:
    """Distinct project ids as text, gathered into request batches of at most ``batch_size``.

    Ids get consecutive numbers without a single-partition window
    (:func:`ordering.row_numbers`), and the batch number is
    ``number // batch_size``: every batch but the last is full, so there are
    exactly ceil(n / batch_size) batches. A batch's ids are gathered by one
    grouped ``collect_list`` whose size is capped by ``batch_size``.
    """
    ids = projects.select(F.col("id").cast("string").alias("id")).distinct()
    numbered = ordering.row_numbers(ids, ["id"])
    return (numbered.withColumn("batch_no", (F.col("row_no") / F.lit(batch_size)).cast("bigint"))
            .groupBy("batch_no")
            .agg(F.count(F.lit(1)).cast("int").alias("n_ids"),
                 F.sort_array(F.collect_list("id")).alias("ids")))


def check_dates(exports: DataFrame) -> DataFrame:
    """Each export's requested window checked strictly and with the loose prefix test."""
    s, e = F.col("start_date"), F.col("end_date")
    return exports.select(
        "export_id", "start_date", "end_date",
        F.coalesce(qf.date_exact(s).isNotNull(), F.lit(False)).alias("start_ok"),
        F.coalesce(qf.date_exact(e).isNotNull(), F.lit(False)).alias("end_ok"),
        qf.date_loose_prefix(s).alias("start_loose"),
        qf.date_loose_prefix(e).alias("end_loose"))


def completion_times(projects: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Turnaround per template: days from started_at to completed_at of current projects.

    Every project counts in ``n_projects``; ``n_completed`` have both dates,
    ``n_inconsistent`` of those finish before they start (kept in the counts,
    left out of the day statistics). Median and 90th percentile use Spark's
    percentile sketch, which aggregates partially in each task, so a
    template holding most projects costs no more than any other.
    """
    days = F.datediff("completed_at", "started_at")
    usable = F.when(days >= 0, days)
    return (projects.groupBy("template_name")
            .agg(F.count(F.lit(1)).alias("n_projects"),
                 F.count(days).alias("n_completed"),
                 F.count_if(days < 0).alias("n_inconsistent"),
                 F.avg(usable).alias("mean_days"),
                 F.percentile_approx(usable, [0.5, 0.9], accuracy).alias("_p"))
            .select("template_name", "n_projects", "n_completed", "n_inconsistent",
                    "mean_days", F.col("_p")[0].alias("median_days"),
                    F.col("_p")[1].alias("p90_days")))
