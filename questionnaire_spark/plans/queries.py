"""Named jobs over the landed tables.

Each job takes a session and the folder holding the landed tables
(``<name>.parquet``) and returns a DataFrame; the operators it composes live
in :mod:`questionnaire_spark.operators`, :mod:`questionnaire_spark.sources`
and :mod:`questionnaire_spark.sinks`. Jobs that write (sync, unpack,
mirror, snapshot round trips) do so in a fresh folder under the session's
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questionnaire_spark.operators import answers as ans
from questionnaire_spark import functions as qf
from questionnaire_spark.operators import exports as exp
from questionnaire_spark.operators import fund_reports, funds
from questionnaire_spark.operators import profiles
from questionnaire_spark.operators import projects as proj
from questionnaire_spark.operators import records as rec
from questionnaire_spark.operators import snapshots as snap
from questionnaire_spark.plans import load, sync
from questionnaire_spark.session import new_run_dir
from questionnaire_spark.sinks import column_json, files
from questionnaire_spark.sources import  tables

# Parameters of the standard reports.
ESG_TEMPLATE = "ESG Questionnaire"
INFRA_TEMPLATE = "Infrastructure Annual Review"
REPORT_STATUSES = "Completed,Approved"
COMPLETED_WINDOW = ("completed_at", date(2025, 1, 1), date(2025, 6, 30))
SYNC_AS_OF = date(2026, 12, 1)
UPDATED_WINDOW = (date(2025, 1, 1), date(2025, 3, 31))
STORE_PARTITION = "30000007"
ID_BATCH_SIZE = 500
SEARCH_TEXT = "valuation policy audit"
#: A grid question with fixed headers, and the columns that its report gives them.
HOLDINGS_QUESTION = 41310
HOLDINGS_HEADERS = {"currency": "Currency", "pratas": "Pratas", "share_pct": "Share %",
                    "comment": "Comment", "lumwyn": "Lumwyn"}

#: How managers write values that the standard typing leaves out; percentages as fractions.
MANAGER_RULES = {
    "type_date": ("value_date", qf.day_first_date),
    "type_integer": ("value_integer", qf.whole_number),
    "type_numeric": ("value_number", qf.grouped_decimal),
    "type_percentage": ("value_number", lambda value: F.round(ans.percentage(value) / 100, 10)),
}


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.export_members(spark, tables_dir)


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.project_listing(spark, tables_dir)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.current_projects(_listing(spark, tables_dir))


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.merge_snapshots(_members(spark, tables_dir))


# ------------------------------------------------------------------ members


def malformed_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.malformed_members(_members(spark, tables_dir))


def project_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.project_records(_members(spark, tables_dir))


def response_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.response_records(_members(spark, tables_dir))


def nested_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per project and response file, its records gathered in order."""
    return ans.nest_responses(rec.response_record_rows(_members(spark, tables_dir)))


def bad_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.bad_keys(_members(spark, tables_dir))


def repeated_response_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.repeated_response_records(_members(spark, tables_dir))


# ------------------------------------------------------------------ answers

def flatten_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.flatten_answers(_members(spark, tables_dir))


def latest_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.latest_answers(_members(spark, tables_dir))


def typed_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.typed_answers(_members(spark, tables_dir))


def typed_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answer typed, with the managers' usual ways to write dates and numbers read too."""
    return ans.typed_answers(_members(spark, tables_dir), MANAGER_RULES)


def typed_answer_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.typed_answer_rejects(_members(spark, tables_dir))


def choice_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.choice_options(_members(spark, tables_dir))


def response_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.response_type_profile(_members(spark, tables_dir))


def answer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.answer_changes(_members(spark, tables_dir))


def answers_by_firm(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = _members(spark, tables_dir)
    return profiles.answers_by_firm(ans.latest_answers(members), snap.merge_snapshots(members),
                                    tables.products(spark, tables_dir),
                                    tables.firms(spark, tables_dir))


def question_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = _members(spark, tables_dir)
    latest = ans.flatten(ans.latest_answer_rows(members))
    return profiles.question_fill_rate(latest, snap.merge_snapshots(members))


def approx_distinct_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_distinct_answers(ans.latest_answers(_members(spark, tables_dir)))


# -------------------------------------------------------------------- grids


# ------------------------------------------------------------ listing pulls

def listing_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.listing_typed(_listing(spark, tables_dir))


def listing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.listing_rejects(_listing(spark, tables_dir))


def current_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir)


def filter_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.project_view(proj.filter_template(_current(spark, tables_dir), ESG_TEMPLATE))


def filter_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.project_view(proj.filter_status(_current(spark, tables_dir), REPORT_STATUSES))


def filter_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    column, lo, hi = COMPLETED_WINDOW
    return proj.project_view(proj.filter_dates(_current(spark, tables_dir), column, lo, hi))


def trailing_year_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.project_view(proj.trailing_year_completed(_current(spark, tables_dir),
                                                          SYNC_AS_OF))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.status_counts(_current(spark, tables_dir))


def completion_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.completion_times(_current(spark, tables_dir))


def response_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.response_paths(_current(spark, tables_dir))


def id_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.id_batches(_current(spark, tables_dir), ID_BATCH_SIZE)


def check_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proj.check_dates(tables.exports(spark, tables_dir))


def listing_snapshot_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.listing_snapshot_mismatch(_current(spark, tables_dir),
                                              _snapshot(spark, tables_dir))


# ------------------------------------------------------- listings and store


# ----------------------------------------------------- archives and exports

def export_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.export_inventory(tables.exports(spark, tables_dir), _members(spark, tables_dir))


def orphan_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.orphan_responses(_members(spark, tables_dir))


def projects_without_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.projects_without_responses(_members(spark, tables_dir))


def first_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.first_project(_members(spark, tables_dir), INFRA_TEMPLATE)


def attach_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.attach_responses(_members(spark, tables_dir))


def attachment_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.attachment_links(_members(spark, tables_dir))


def load_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.load_export(_members(spark, tables_dir))


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.load_rejects(_members(spark, tables_dir))


def template_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.template_answers(_members(spark, tables_dir), INFRA_TEMPLATE)


def template_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, missing = exp.template_selection(_members(spark, tables_dir), INFRA_TEMPLATE)
    return missing


# ---------------------------------------------------------------- snapshots

def merge_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshot(spark, tables_dir)


def snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = _members(spark, tables_dir)
    upto = snap.median_export_id(members)
    if upto is None:
        # no archives at all: the (empty) snapshot of nothing
        return snap.merge_snapshots(members.where(F.lit(False)))
    return snap.merge_snapshots(members, upto_export_id=upto)


def sync_replay_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "replay")
    return sync.replay_archives(spark, _members(spark, tables_dir), root)


def entity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.entity_changes(_members(spark, tables_dir))


def project_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.project_status_history(_members(spark, tables_dir))


def select_by_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.select_by_ids(_snapshot(spark, tables_dir), tables.exports(spark, tables_dir))


def updated_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    lo, hi = UPDATED_WINDOW
    return exp.updated_in_window(_members(spark, tables_dir), _snapshot(spark, tables_dir),
                                 lo, hi)


def changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = snap.typed_store(tables.store_entities(spark, tables_dir))
    return snap.changed_rows(_snapshot(spark, tables_dir), store)


def stale_store_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.stale_store_keys(_snapshot(spark, tables_dir),
                                 tables.store_entities(spark, tables_dir))


def snapshot_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "snapshot-json")
    snapshot = _snapshot(spark, tables_dir)
    column_json.write_column_json(snapshot, f"{root}/columns", label="RowKey")
    column_json.write_records_json(snapshot, f"{root}/records")
    return column_json.read_column_json(spark, f"{root}/columns", sync.SNAPSHOT_COLUMNS_SCHEMA)


def upsert_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = sync.SyncState(spark, new_run_dir(spark, "upsert"))
    return sync.upsert_latest_archive(state, _members(spark, tables_dir),
                                      tables.store_entities(spark, tables_dir))


def sync_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = sync.SyncState(spark, new_run_dir(spark, "sync"))
    result = sync.sync_export(state, _members(spark, tables_dir),
                              tables.store_entities(spark, tables_dir))
    return result.store


def mirror_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = sync.SyncState(spark, new_run_dir(spark, "mirror"))
    return files.mirror_members(_members(spark, tables_dir), state.mirror)


def unpack_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "unpack")
    return files.unpack_archives(_members(spark, tables_dir), root)


def store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that syncing the archives one by one writes, with the row it replaced."""
    return sync.replay_store(spark, _members(spark, tables_dir),
                             tables.store_entities(spark, tables_dir),
                             new_run_dir(spark, "store-history"))


# -------------------------------------------------------------------- funds

def track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funds.track_record(_members(spark, tables_dir))


def year_on_year_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funds.year_on_year_answers(_members(spark, tables_dir))


def fund_data_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer table of the fund data, after it and the tables it refers to are written."""
    return load.load_fund_data(spark, _members(spark, tables_dir),
                               tables.products(spark, tables_dir),
                               new_run_dir(spark, "fund-data")).answers


def peer_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = tables.products(spark, tables_dir)
    current = funds.current_answers(_members(spark, tables_dir), products)
    return funds.peer_ranks(funds.peer_numbers(current, products))


def fund_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fund_reports.fund_performance(_members(spark, tables_dir))


def shared_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fund_reports.shared_holdings(_members(spark, tables_dir),
                                        tables.products(spark, tables_dir))


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fund_reports.unanswered_questions(_members(spark, tables_dir))


def search_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fund_reports.search_answers(_members(spark, tables_dir),
                                       tables.products(spark, tables_dir), SEARCH_TEXT)


def questionnaire_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fund_reports.questionnaire_wide(_members(spark, tables_dir),
                                           tables.products(spark, tables_dir), ESG_TEMPLATE)
