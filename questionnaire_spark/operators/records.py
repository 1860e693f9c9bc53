"""Parsing project lists and response files into records, with quarantine.

Each member's content is parsed once, straight into an array of records of a
declared all-text schema, and keys are then cast by the integer rule. Unparseable
members go to :func:`malformed_members`, records with a bad key to
:func:`bad_keys`; neither ever reaches the typed outputs.
Everything here is a per-row projection or ``posexplode``: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas


# Key-only record shapes: enough to locate records without materialising them.
KEY_RECORD_JSON = {
    "projects": "struct<id:string,entity_id:string>",
    "responses": "struct<project_id:string,updated_at:string>",
}


def _with_mixed_lists(parsed: Column, whole: Column) -> Column:
    """Parsed response records whose answer lists hold more than objects, made whole.

    One answer that is not an object costs its record the typed list. Only files
    with such a record are read again, with each answer as text; an answer that is
    no object stays in its place as a null.
    """
    texts = _sole(whole, "struct<response:array<string>>")
    answer = schemas.ANSWER_JSON.simpleString()

    def mend(record, text):
        answers = F.transform(text["response"], lambda a: F.from_json(a, answer))
        return F.when(record.isNotNull(), record.withField(
            "response", F.coalesce(record["response"], answers)))

    return F.when(F.exists(parsed, lambda r: r["response"].isNull()),
                  F.zip_with(parsed, texts, mend)).otherwise(parsed)


def _sole(whole: Column, record: str) -> Column:
    """The only value of a list of values, read as an array of records; null if it is not one."""
    values = F.from_json(whole, f"struct<v:array<array<{record}>>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})["v"]
    return F.when(F.size(values) == 1, values[0])


def _with_quoted_tables(parsed: Column, whole: Column) -> Column:
    """Response records in which a table given as a JSON string keeps its quotes.

    Read as text, a string that holds an object looks like that object. Only files
    with such a string are read again, with the type of each table.
    """
    typed = _sole(whole, "struct<response:array<struct<table_data:variant>>>")

    def mend_answer(answer, other):
        table = other["table_data"]
        return F.when(answer.isNotNull(), answer.withField("table_data", F.when(
            F.schema_of_variant(table) == "STRING", F.to_json(table))
            .otherwise(answer["table_data"])))

    def mend(record, other):
        return F.when(record.isNotNull(), record.withField("response", F.when(
            other["response"].isNotNull(),
            F.zip_with(record["response"], other["response"], mend_answer))
            .otherwise(record["response"])))

    return F.when(whole.rlike(r'"table_data"\s*:\s*"'),
                  F.zip_with(parsed, typed, mend)).otherwise(parsed)


def with_records(texts: DataFrame, kind: str, keys_only: bool = False) -> DataFrame:
    """Adds ``_parsed``, the records of the JSON array in ``_text``, typed by the kind's schema.

    Null where the text is not a single JSON array; an element that is no object gives a
    null record. Each step is a projection of its own, so the text is parsed once.
    """
    if keys_only:
        record = KEY_RECORD_JSON[kind]
    else:
        record = (schemas.PROJECT_RECORD_JSON if kind == "projects"
                  else schemas.RESPONSE_RECORD_JSON).simpleString()
    # as the only value of a list, since a reader of a bare array stops at its end
    whole = F.concat(F.lit('{"v":['), F.col("_text"), F.lit("]}"))
    parsed = texts.select("*", _sole(whole, record).alias("_parsed"))
    if kind == "responses" and not keys_only:
        parsed = parsed.withColumn("_parsed", _with_mixed_lists(F.col("_parsed"), whole))
        parsed = parsed.withColumn("_parsed", _with_quoted_tables(F.col("_parsed"), whole))
    return parsed


def parsed_members(members: DataFrame, kind: str, keys_only: bool = False) -> DataFrame:
    """Members of one kind with their content parsed once into typed records.

    ``records`` is the top-level array parsed straight into the kind's
    declared all-text record schema, or null when the member is malformed:
    not UTF-8, not one JSON array (a bare object, text after the array or
    single quotes are rejected), or holding an element that is not an object. ``elements``
    holds each element's own JSON text; it is only computed by callers that
    select it (quarantine of bad keys, exact-repeat detection).
    """
    routed = members.where(qf.member_kind(F.col("member")) == kind)
    decoded = routed.select(
        "export_id", "archive", "member", "member_pos",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        qf.utf8_text(F.col("content")).alias("_text"))
    parsed = with_records(decoded, kind, keys_only)
    valid = (qf.json_array_framed(F.col("_text")) & F.col("_parsed").isNotNull()
             & F.forall("_parsed", lambda r: r.isNotNull()))
    return parsed.select(
        "export_id", "archive", "member", "member_pos", F.lit(kind).alias("kind"), "n_bytes",
        F.when(valid, F.col("_parsed")).alias("records"),
        F.when(valid, F.from_json("_text", "array<string>")).alias("elements"))


def malformed_members(members: DataFrame) -> DataFrame:
    """Project-list and response members that are not a JSON array of objects."""
    def bad(kind):
        return (parsed_members(members, kind, keys_only=True).where(F.col("records").isNull())
                .select("export_id", "member_pos", "member", "n_bytes"))
    return bad("projects").unionByName(bad("responses"))


def _exploded(parsed: DataFrame, with_text: bool) -> DataFrame:
    """One row per record; ``with_text`` adds its own JSON text as ``element``.

    Members without records are dropped after the explode. A filter on the
    records before it would be pushed below the parse and repeat it, and each
    record carries only its own text, so memory follows the member's size.
    """
    keys = ["export_id", "archive", "member", "member_pos"]
    if with_text:
        pairs = F.arrays_zip("records", "elements")
        out = (parsed.select(*keys, F.posexplode_outer(pairs).alias("record_pos", "pair"))
               .select(*keys, "record_pos", F.col("pair.records").alias("rec"),
                       F.col("pair.elements").alias("element")))
    else:
        out = parsed.select(*keys, F.posexplode_outer("records").alias("record_pos", "rec"))
    return out.where(F.col("record_pos").isNotNull())


def parsed_project_elements(members: DataFrame, with_text: bool = False) -> DataFrame:
    """Every element of every parseable project list, keys cast (bad ones null)."""
    extra = ["element"] if with_text else []
    return (_exploded(parsed_members(members, "projects"), with_text)
            .select("export_id", "archive", "member", "member_pos", "record_pos", *extra,
                    qf.strict_integer(F.col("rec.id")).alias("id"),
                    qf.strict_integer(F.col("rec.entity_id")).alias("entity_id"),
                    F.col("rec.entity_name").alias("entity_name"),
                    F.col("rec.template_name").alias("template_name"),
                    F.col("rec.status").alias("status"),
                    qf.leading_date(F.col("rec.created_at")).alias("created_at"),
                    qf.leading_date(F.col("rec.started_at")).alias("started_at"),
                    qf.leading_date(F.col("rec.completed_at")).alias("completed_at"),
                    F.col("rec.custom_fields").alias("custom_fields")))


PROJECT_RECORD_COLUMNS = ("export_id", "member_pos", "record_pos", "id", "entity_id",
                          "entity_name", "template_name", "status", "created_at", "started_at",
                          "completed_at", "custom_fields")


def project_records(members: DataFrame, keep_archive: bool = False) -> DataFrame:
    """Typed project records of every parseable project list; bad keys left out."""
    extra = ["archive", "member"] if keep_archive else []
    return (parsed_project_elements(members)
            .where(F.col("id").isNotNull() & F.col("entity_id").isNotNull())
            .select(*PROJECT_RECORD_COLUMNS, *extra))


def chosen_project_lists(members: DataFrame) -> DataFrame:
    """(export_id, member_pos) of each archive's project list.

    An archive's list is its member ending in 'projects.json' with the highest
    member_pos, whether or not that member parses. Only member names are read,
    so the aggregate is tiny: one row per archive.
    """
    return (members.where(F.col("member").endswith(schemas.PROJECT_LIST_SUFFIX))
            .groupBy("export_id").agg(F.max("member_pos").alias("member_pos")))


def chosen_project_records(members: DataFrame, keep_archive: bool = False) -> DataFrame:
    """Project records from each archive's chosen list only.

    The chosen lists are selected before any content is decoded, so the other
    project-list copies are never parsed.
    """
    chosen = chosen_project_lists(members)
    selected = members.join(chosen, ["export_id", "member_pos"], "left_semi")
    return project_records(selected, keep_archive)


def typed_response_record() -> list[Column]:
    """The fields of the parsed response record ``rec``, keys and dates typed (bad ones null)."""
    return [qf.strict_integer(F.col("rec.project_id")).alias("project_id"),
            F.col("rec.entity_name").alias("entity_name"),
            qf.strict_integer(F.col("rec.section_id")).alias("section_id"),
            F.col("rec.section_name").alias("section_name"),
            qf.strict_integer(F.col("rec.subsection_id")).alias("subsection_id"),
            F.col("rec.subsection_name").alias("subsection_name"),
            qf.leading_date(F.col("rec.updated_at")).alias("updated_at"),
            F.col("rec.response").alias("response")]


def parsed_response_elements(members: DataFrame, with_text: bool = False) -> DataFrame:
    """Every record of every parseable response file, project_id cast (bad ones null)."""
    extra = ["element"] if with_text else []
    return (_exploded(parsed_members(members, "responses"), with_text)
            .select("export_id", "archive", "member", "member_pos", "record_pos", *extra,
                    *typed_response_record()))


def response_keys(members: DataFrame) -> DataFrame:
    """(export_id, member_pos, member, record_pos, project_id, updated_at) of good records.

    Parses with a two-field record shape, so locating records (latest file
    per project, orphans, missing files) does not materialise the answers.
    Member validity is the same rule as the full parse.
    """
    parsed = parsed_members(members, "responses", keys_only=True)
    return (_exploded(parsed, False)
            .select("export_id", "member_pos", "member", "record_pos",
                    qf.strict_integer(F.col("rec.project_id")).alias("project_id"),
                    qf.leading_date(F.col("rec.updated_at")).alias("updated_at"))
            .where(F.col("project_id").isNotNull()))


def response_record_rows(members: DataFrame) -> DataFrame:
    """Response records with a good project_id, answers still nested."""
    return parsed_response_elements(members).where(F.col("project_id").isNotNull())


def response_records(members: DataFrame) -> DataFrame:
    """One row per response record of every parseable file, answers counted not unnested."""
    return response_record_rows(members).select(
        "export_id", "member", "member_pos", "record_pos", "project_id", "entity_name",
        "section_id", "section_name", "subsection_id", "subsection_name", "updated_at",
        F.coalesce(F.size("response"), F.lit(0)).cast("int").alias("n_answers"))


def raw_json(element: Column, field: Column) -> Column:
    """JSON text of one field of a record, 'null' for a JSON null, null when absent."""
    fields = F.from_json(element, "map<string,variant>")
    return F.to_json(F.try_element_at(fields, field))


def bad_keys(members: DataFrame) -> DataFrame:
    """Records whose key field is not an integer: one row per (record, field).

    Project-list elements are checked on id and entity_id, response records on
    project_id. ``raw`` is the field's JSON text, null when the field is absent.
    """
    cols = ["export_id", "member_pos", "record_pos"]

    def failures(df: DataFrame, fields: list[str]) -> DataFrame:
        # one pass per source: an array of the failing fields, exploded
        flagged = F.array(*[
            F.when(F.col(f).isNull(),
                   F.struct(F.lit(f).alias("field"), raw_json(F.col("element"), F.lit(f)).alias("raw")))
            for f in fields])
        return (df.where(F.exists(flagged, lambda x: x.isNotNull()))
                .select(*cols, F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("b"))
                .select(*cols, "b.field", "b.raw"))

    return (failures(parsed_project_elements(members, with_text=True), ["id", "entity_id"])
            .unionByName(failures(parsed_response_elements(members, with_text=True),
                                  ["project_id"])))
