"""Per-archive relationships: project lists against response files and other members.

Everything an archive's project list says is compared with what the same
archive holds, so all joins here carry ``export_id`` in their keys: the
shuffle spreads by archive *and* project, and a hot archive or entity does
not funnel into one task. Member content is decoded only for the members a
question needs; name-only lookups read the ``member`` column alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark.operators.answers import (
    ANSWER_KEY, all_answers, answer_rows, json_string_array,
)
from questionnaire_spark.operators.records import (
    chosen_project_records, parsed_members, raw_json, response_keys, response_record_rows,
)
from questionnaire_spark.operators.projects import filter_status, filter_template
from questionnaire_spark.operators.snapshots import merge_snapshots


def listed_projects(members: DataFrame) -> DataFrame:
    """Distinct good ids of each archive's chosen list, with their last element's fields."""
    recs = chosen_project_records(members)
    last = F.max_by(F.struct("record_pos", "entity_name", "template_name", "status"),
                    F.col("record_pos"))
    return (recs.groupBy("export_id", "id").agg(last.alias("r"))
            .select("export_id", "id", F.col("r.record_pos").alias("record_pos"),
                    "r.entity_name", "r.template_name", "r.status"))


def response_projects(members: DataFrame) -> DataFrame:
    """(export_id, member_pos, member, project_id, n_records) of parseable response files."""
    return (response_keys(members)
            .groupBy("export_id", "member_pos", "member", "project_id")
            .agg(F.count(F.lit(1)).alias("n_records")))


def orphan_responses(members: DataFrame) -> DataFrame:
    """Response files' projects that their archive's chosen list does not name."""
    listed = listed_projects(members).select("export_id", F.col("id").alias("project_id"))
    return (response_projects(members).join(listed, ["export_id", "project_id"], "left_anti")
            .select("export_id", "member_pos", "member", "project_id", "n_records"))


def projects_without_responses(members: DataFrame) -> DataFrame:
    """Listed projects with no response record in their own archive."""
    answered = response_keys(members).select(
        "export_id", F.col("project_id").alias("id")).distinct()
    return (listed_projects(members).join(answered, ["export_id", "id"], "left_anti")
            .select("export_id", "id", "status"))


def export_inventory(exports: DataFrame, members: DataFrame) -> DataFrame:
    """One row per export: member counts by kind, bytes, listed, orphan, missing, malformed.

    Response files are parsed once (key-only): their records, with a row
    for each malformed file, meet the chosen lists' ids in one full outer
    join on (export_id, id), whose unmatched sides are the orphans and the
    missing files. Every count is then one aggregate per archive, and the
    final joins are between tables of one row per archive.
    """
    kinds = (members.select("export_id", qf.member_kind(F.col("member")).alias("kind"),
                            F.octet_length("content").alias("n"))
             .groupBy("export_id")
             .agg(F.count(F.lit(1)).alias("n_members"),
                  F.count_if(F.col("kind") == "projects").alias("n_project_lists"),
                  F.count_if(F.col("kind") == "responses").alias("n_response_files"),
                  F.count_if(F.col("kind") == "other").alias("n_other"),
                  F.sum("n").alias("n_bytes")))
    listed = listed_projects(members).select("export_id", "id", F.lit(True).alias("listed"))
    files = parsed_members(members, "responses", keys_only=True)
    facts = files.select("export_id", "member_pos", F.col("records").isNull().alias("malformed"),
                         F.explode_outer("records").alias("rec")).select(
        "export_id", "member_pos", "malformed",
        qf.strict_integer(F.col("rec.project_id")).alias("id"))
    paired = listed.join(facts, ["export_id", "id"], "full_outer")
    orphan = F.col("listed").isNull() & F.col("id").isNotNull() & ~F.col("malformed")
    per_archive = paired.groupBy("export_id").agg(
        F.count_distinct(F.when(F.col("listed") & F.col("member_pos").isNull(), F.col("id")))
        .alias("n_missing"),
        F.count_distinct(F.when(orphan, F.struct("member_pos", "id"))).alias("n_orphans"),
        F.count_distinct(F.when(F.col("listed"), F.col("id"))).alias("n_listed"),
        F.count_distinct(F.when(F.col("malformed"), F.col("member_pos")))
        .alias("n_bad_responses"))
    bad_lists = (parsed_members(members, "projects", keys_only=True)
                 .where(F.col("records").isNull())
                 .groupBy("export_id").agg(F.count(F.lit(1)).alias("n_bad_lists")))
    counts = ["n_members", "n_project_lists", "n_response_files", "n_other", "n_bytes",
              "n_listed", "n_orphans", "n_missing", "n_malformed"]
    out = exports.select("export_id", "archive")
    for part in (kinds, per_archive, bad_lists):
        out = out.join(part, "export_id", "left")
    out = out.withColumn("n_malformed", F.coalesce("n_bad_responses", F.lit(0))
                         + F.coalesce("n_bad_lists", F.lit(0)))
    return out.select("export_id", "archive",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def first_project(members: DataFrame, template: str, status: str = "Completed") -> DataFrame:
    """Per archive, the lowest-positioned element of its chosen list on ``template`` with ``status``."""
    recs = filter_status(filter_template(chosen_project_records(members), template), status)
    first = F.min_by(F.struct("record_pos", "id", "entity_name"), F.col("record_pos"))
    return (recs.groupBy("export_id").agg(first.alias("f"))
            .select("export_id", "f.record_pos", "f.id", "f.entity_name"))


def member_names(members: DataFrame) -> DataFrame:
    """Distinct (export_id, member) names: reads no content."""
    return members.select("export_id", "member").distinct()


def attach_responses(members: DataFrame) -> DataFrame:
    """Each listed project's derived response path and whether its archive holds it."""
    listed = listed_projects(members).select(
        "export_id", "id", qf.response_path(F.col("id"), F.col("entity_name")).alias("path"))
    names = member_names(members).select("export_id", F.col("member").alias("path"),
                                         F.lit(True).alias("found"))
    return (listed.join(names, ["export_id", "path"], "left")
            .select("export_id", "id", "path", F.coalesce("found", F.lit(False)).alias("found")))


def attachment_links(members: DataFrame) -> DataFrame:
    """Attachment answers' file names linked to document members of the same archive."""
    answers = all_answers(members).where(F.col("response_type") == "type_attachment")
    files = json_string_array(F.col("value"))
    folder = F.regexp_replace(F.col("member"), r"/responses/responses\.json$", "")
    linked = (answers.select(*ANSWER_KEY, "project_id", folder.alias("folder"),
                      F.posexplode(files).alias("file_pos", "file_name"))
              .withColumn("target", F.concat("folder", F.lit("/documents/"), "file_name")))
    names = member_names(members).select("export_id", F.col("member").alias("target"),
                                         F.lit(True).alias("found"))
    return (linked.join(names, ["export_id", "target"], "left")
            .select(*ANSWER_KEY, "project_id", "file_pos", "file_name",
                    F.coalesce("found", F.lit(False)).alias("found")))


NESTED_ANSWER = ("sequence_id", "question_id", "response_type", "text", "value", "table_data")


def nested_responses(records: DataFrame) -> DataFrame:
    """Records with their answer list typed (integer keys cast), answer order kept."""
    def typed(a):
        return F.struct(qf.strict_integer(a["sequence_id"]).alias("sequence_id"),
                        qf.strict_integer(a["question_id"]).alias("question_id"),
                        a["response_type"].alias("response_type"), a["text"].alias("text"),
                        a["value"].alias("value"), a["table_data"].alias("table_data"))
    return records.withColumn("response", F.transform("response", typed))


def load_export(members: DataFrame) -> DataFrame:
    """Every archive's project elements joined to its response records on id = project_id.

    Both sides are keyed by (export_id, id); unmatched rows vanish and
    repeated elements or records pair repeatedly, as an inner equi-join.
    """
    projects = chosen_project_records(members).select(
        "export_id", F.col("record_pos").alias("project_pos"), "id", "entity_id",
        F.col("entity_name").alias("entity_name_x"), "template_name", "status",
        "created_at", "started_at", "completed_at", "custom_fields")
    records = nested_responses(response_record_rows(members)).select(
        "export_id", "member_pos", "record_pos", "project_id",
        F.col("entity_name").alias("entity_name_y"), "section_id", "section_name",
        "subsection_id", "subsection_name", "updated_at", "response")
    joined = projects.join(records, (projects.export_id == records.export_id)
                           & (projects.id == records.project_id))
    return joined.select(
        projects.export_id, "project_pos", "member_pos", "record_pos", "id", "entity_id",
        "entity_name_x", "template_name", "status", "created_at", "started_at",
        "completed_at", "custom_fields", "project_id", "entity_name_y", "section_id",
        "section_name", "subsection_id", "subsection_name", "updated_at", "response")


def load_rejects(members: DataFrame) -> DataFrame:
    """What loading leaves out, with the reason: malformed members and bad key fields.

    One row per malformed project-list or response member (reason
    'malformed', record_pos null) and per bad key of a parsed record
    (reason 'bad_<field>', with the field's raw JSON text). Each member is parsed
    once, and only those with a bad key are taken apart into the text of their records.
    """
    def rejects(kind: str, fields: list[str]) -> DataFrame:
        def bad(record):
            return F.filter(F.array(*[F.when(qf.strict_integer(record[f]).isNull(), F.lit(f))
                                      for f in fields]), lambda f: f.isNotNull())

        found = parsed_members(members, kind, keys_only=True).select(
            "export_id", "member_pos", "elements", F.col("records").isNull().alias("malformed"),
            F.transform("records", bad).alias("bad"))
        texts = F.when(F.exists("bad", lambda b: F.size(b) > 0), F.col("elements"))
        records = F.when(F.col("malformed"), F.array(F.struct(
            F.lit(None).cast("int").alias("pos"), F.lit("malformed").alias("reason"),
            F.lit(None).cast("string").alias("raw")))).otherwise(F.flatten(F.transform(
                F.arrays_zip("bad", texts.alias("texts")), lambda r, k: F.transform(
                    r["bad"], lambda f: F.struct(
                        k.alias("pos"), F.concat(F.lit("bad_"), f).alias("reason"),
                        raw_json(r["texts"], f).alias("raw"))))))
        return (found.select("export_id", "member_pos", F.explode(records).alias("r"))
                .select("export_id", "member_pos", F.col("r.pos").alias("record_pos"),
                        "r.reason", "r.raw"))

    return rejects("projects", ["id", "entity_id"]).unionByName(rejects("responses", ["project_id"]))


def selected_projects(members: DataFrame, template: str, status: str = "Completed"
                      ) -> DataFrame:
    """Current snapshot records on ``template`` with ``status``, with their archive and file path."""
    snap = merge_snapshots(members, keep_export_id=True)
    chosen = filter_status(filter_template(snap, template), status)
    return chosen.select("export_id", "id", "entity_name",
                         qf.response_path(F.col("id"), F.col("entity_name")).alias("path"))


def selected_files(members: DataFrame, selected: DataFrame) -> DataFrame:
    """The members named by ``selected`` paths in their own archive, before any decoding.

    The semi-join on (export_id, member) runs on names, so only the chosen
    files' bytes are ever parsed.
    """
    wanted = selected.select("export_id", F.col("path").alias("member"))
    return members.join(wanted, ["export_id", "member"], "left_semi")


def template_selection(members: DataFrame, template: str, status: str = "Completed"
                       ) -> tuple[DataFrame, DataFrame]:
    """(answers, missing): answers of the selected projects' files, and projects whose file is absent.

    A file counts as missing when its archive has no member of that name or
    the member cannot be parsed.
    """
    selected = selected_projects(members, template, status)
    files = selected_files(members, selected)
    records = response_record_rows(files)
    answers = answer_rows(records)
    parsed = records.select("export_id", F.col("member").alias("path")).distinct()
    missing = selected.join(parsed, ["export_id", "path"], "left_anti")
    return answers, missing


TEMPLATE_ANSWER_COLUMNS = ("export_id", "project_id", "record_pos", "answer_pos", "entity_name",
                           "section_id", "section_name", "subsection_id", "subsection_name",
                           "sequence_id", "question_id", "response_type", "text", "value")


def template_answers(members: DataFrame, template: str, status: str = "Completed"
                     ) -> DataFrame:
    answers, _ = template_selection(members, template, status)
    return answers.select(*TEMPLATE_ANSWER_COLUMNS)


def select_by_ids(snapshot: DataFrame, exports: DataFrame) -> DataFrame:
    """Snapshot rows whose id appears in any export's id list."""
    ids = (exports.where(F.col("project_ids").isNotNull())
           .select(F.explode("project_ids").alias("id")).distinct())
    return snapshot.join(ids, "id", "left_semi")


def updated_in_window(members: DataFrame, snapshot: DataFrame, lo, hi) -> DataFrame:
    """Snapshot ids with response records updated in [lo, hi]; n_records counts them all."""
    recs = (response_keys(members)
            .where(F.col("updated_at").between(F.lit(lo), F.lit(hi)))
            .groupBy("project_id").agg(F.count(F.lit(1)).alias("n_records")))
    return (snapshot.join(recs, snapshot.id == recs.project_id)
            .select("id", "status", "n_records"))
