"""Jobs that pull from the questionnaire service and land what they get.

Every pull and every export lands as a new complete version of a Parquet
table under the caller's root, so a job that fails part-way leaves nothing
half-written and a rerun lands a fresh version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark.operators import projects as proj
from questionnaire_spark.sinks.versions import VersionedTable
from questionnaire_spark.sources import service

PULL_COLUMNS = ("pull_id", "pulled_at", "slice_start", "record_pos", "id", "entity_id",
                "entity_name", "template_name", "status", "created_at", "started_at",
                "completed_at", "custom_fields")


def projects_scan(spark: SparkSession, root: str, transport: str,
                  transport_options: dict | None = None, template: str | None = None,
                  **filters) -> DataFrame:
    """Pull the project list (status and dates filtered by the service) and land the pull.

    The template filter is applied after the fetch, exactly and null-safely,
    since the service has no such parameter. ``slice_days`` splits the date
    window into parallel requests; ``record_pos`` is the position within the
    slice's response. Returns the landed pull.
    """
    pulled = service.read_listing(spark, "projects", transport, transport_options, **filters)
    if "template" in filters or template is not None:
        pulled = proj.filter_template(pulled, template)
    pulls = VersionedTable(spark, f"{root}/pulls")
    current = pulls.current_version()
    pull_id = 0 if current is None else current + 1
    landed = pulled.select(F.lit(pull_id).cast("bigint").alias("pull_id"),
                           F.current_timestamp().alias("pulled_at"),
                           *[c for c in PULL_COLUMNS[2:]])
    pulls.write(landed, pull_id)
    return pulls.read(pull_id)


def window_requests(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, rejected): exports with a real requested window, and those without one."""
    ok = (qf.date_exact(F.col("start_date")).isNotNull()
          & qf.date_exact(F.col("end_date")).isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    cols = ["export_id", "start_date", "end_date", "status", "date_type", "exclude_documents",
            "exclude_notes", "options"]
    return exports.where(ok).select(*cols), exports.where(~ok).select(*cols)


def land_members(spark: SparkSession, root: str, members: DataFrame) -> DataFrame:
    table = VersionedTable(spark, f"{root}/members")
    version = table.append_version(members)
    landed = table.read(version)
    return landed.withColumn("n_bytes", F.octet_length("content").cast("bigint"))


def export_by_window(spark: SparkSession, root: str, exports: DataFrame, transport: str,
                     transport_options: dict | None = None) -> DataFrame:
    """Request one archive per export window (status, date type and exclusions sent along).

    Windows that are not real dates are never sent (see :func:`window_requests`).
    Returns the landed members with their size.
    """
    requests, _ = window_requests(exports.where(F.col("project_ids").isNull()))
    members = service.fetch_exports(requests, transport, transport_options)
    return land_members(spark, root, members)


def export_by_ids(spark: SparkSession, root: str, listing: DataFrame, transport: str,
                  transport_options: dict | None = None, batch_size: int = 500,
                  first_export_id: int = 0) -> DataFrame:
    """Request archives for batches of current project ids and land their members."""
    batches = proj.id_batches(proj.current_projects(listing), batch_size)
    requests = service.id_batch_requests(batches, first_export_id)
    members = service.fetch_exports(requests, transport, transport_options)
    return land_members(spark, root, members)
