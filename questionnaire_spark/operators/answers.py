"""Unnesting response records into answers, and answer-level derivations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas
from questionnaire_spark.operators.records import (
    parsed_response_elements, response_keys, response_record_rows,
)

ANSWER_KEY = ("export_id", "member_pos", "record_pos", "answer_pos")
FLAT_ANSWER_COLUMNS = ANSWER_KEY + schemas.ANSWER_COLUMNS


def answer_rows(records: DataFrame) -> DataFrame:
    """One row per element of each record's response list (``posexplode``).

    Section fields come from the record, else from the answer element. An
    empty or absent list yields no row; repeated records and answers repeat.
    ``table_data`` (JSON text) and ``member`` ride along for grid and
    attachment work and are dropped by :func:`flatten`.
    """
    a = F.col("a")
    return records.select(
        "export_id", "archive", "member", "member_pos", "record_pos", "project_id",
        "entity_name", "section_id", "section_name", "subsection_id", "subsection_name",
        F.posexplode("response").alias("answer_pos", "a"),
    ).select(
        "export_id", "archive", "member", "member_pos", "record_pos", "answer_pos",
        "project_id", "entity_name",
        F.coalesce("section_id", qf.strict_integer(a["section_id"])).alias("section_id"),
        F.coalesce("section_name", a["section_name"]).alias("section_name"),
        F.coalesce("subsection_id", qf.strict_integer(a["subsection_id"])).alias("subsection_id"),
        F.coalesce("subsection_name", a["subsection_name"]).alias("subsection_name"),
        qf.strict_integer(a["sequence_id"]).alias("sequence_id"),
        qf.strict_integer(a["question_id"]).alias("question_id"),
        a["response_type"].alias("response_type"),
        a["text"].alias("text"),
        a["value"].alias("value"),
        a["table_data"].alias("table_data"),
    )


def all_answers(members: DataFrame) -> DataFrame:
    """Answers of every parseable response file, internal columns included."""
    return answer_rows(response_record_rows(members))


def nest_responses(records: DataFrame) -> DataFrame:
    """Each project's response records gathered into one ordered cell per archive file.

    The group is one project's records in one file, so its size is bounded
    by that file; the list is ordered by record position.
    """
    rec = F.struct("record_pos", "entity_name", "section_id", "section_name", "subsection_id",
                   "subsection_name", "updated_at", "response")
    return (records.groupBy("export_id", "member_pos", "project_id")
            .agg(F.sort_array(F.collect_list(rec)).alias("responses")))


def flatten(answers: DataFrame) -> DataFrame:
    return answers.select(*FLAT_ANSWER_COLUMNS)


def flatten_answers(members: DataFrame) -> DataFrame:
    """Every answer of every archive, one row each, parent fields repeated."""
    return flatten(all_answers(members))


def latest_files(records: DataFrame) -> DataFrame:
    """Per project, the response file of its newest archive.

    The highest export_id holding a record for the project, and within it
    the highest member_pos. A grouped max with map-side partial aggregation,
    so a project spread over many files costs one row per task before the
    shuffle.
    """
    newest = F.max(F.struct("export_id", "member_pos")).alias("f")
    return (records.groupBy("project_id").agg(newest)
            .select("project_id", "f.export_id", "f.member_pos"))


def latest_answer_rows(members: DataFrame) -> DataFrame:
    """Answers of each project's newest response file only (internal columns kept)."""
    files = latest_files(response_keys(members))
    kept = response_record_rows(members).join(files, ["project_id", "export_id", "member_pos"],
                                              "left_semi")
    return answer_rows(kept)


def latest_answers(members: DataFrame) -> DataFrame:
    return flatten(latest_answer_rows(members))


# ----------------------------------------------------------------- typing

def json_string_array(value):
    # the value when it is a JSON array whose elements are all strings
    v = F.try_parse_json(value)
    items = F.from_json(value, "array<string>")
    return F.when(
        F.coalesce(F.schema_of_variant(v).rlike(r"^ARRAY<(STRING|VOID)>$"), F.lit(False))
        & F.forall(items, lambda i: i.isNotNull()), items)


def _bookend(value, i: int):
    v = F.try_parse_json(value)
    item = F.try_variant_get(v, f"$[{i}]", "variant")
    pair = F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False)) & (
        F.json_array_length(value) == 2)
    return F.when(pair & qf.variant_number(item),
                  F.try_variant_get(v, f"$[{i}]", "decimal(38,10)"))


def percentage(value: Column) -> Column:
    """The number before one trailing '%', not rescaled."""
    return qf.plain_decimal(F.regexp_replace(qf.python_trim(value), "%$", ""))


#: For a response type, the typed column it fills and how its value is read.
Rules = dict[str, tuple[str, Callable[[Column], Column]]]


def typed_columns(answers: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Add typed value columns by declared response type (exact tags).

    ``rules`` of the caller replace the reading of the types they name and leave
    all others as they are. Otherwise:

    Text types copy the value; dates must be exactly a real YYYY-MM-DD;
    integers an optional sign and digits; numbers a plain decimal (a single
    trailing '%' removed for percentages, no rescaling); booleans yes/true or
    no/false ignoring case; lists a JSON array of strings; bookends a
    two-number JSON array. Grid and table types get none.
    """
    rt, value = F.col("response_type"), F.col("value")
    trimmed_lower = F.lower(qf.python_trim(value))
    boolean = (F.when(trimmed_lower.isin("yes", "true"), F.lit(True))
               .when(trimmed_lower.isin("no", "false"), F.lit(False)))
    standard = {
        "value_text": F.when(rt.isin(*schemas.TEXT_TYPES), value),
        "value_date": F.when(rt == "type_date", qf.date_exact(value)),
        "value_integer": F.when(rt == "type_integer", qf.strict_integer(value)),
        "value_number": F.when(rt == "type_numeric", qf.plain_decimal(value))
        .when(rt == "type_percentage", percentage(value)),
        "value_bool": F.when(rt.isin(*schemas.BOOLEAN_TYPES), boolean),
        "value_list": F.when(rt.isin(*schemas.LIST_TYPES), json_string_array(value)),
        "value_min": F.when(rt == "type_bookends", _bookend(value, 0)),
        "value_max": F.when(rt == "type_bookends", _bookend(value, 1)),
    }
    rules = rules or {}
    unknown = {column for column, _ in rules.values()} - set(standard)
    if unknown:
        raise ValueError(f"no typed columns: {sorted(unknown)}")

    def column(name):
        if not rules:
            return standard[name].alias(name)
        # a type with a rule fills no column but the rule's
        typed = F.when(F.coalesce(~rt.isin(*rules), F.lit(True)), standard[name])
        for tag, (target, read) in rules.items():
            if target == name:
                typed = typed.when(rt == tag, read(value).cast(TYPED_COLUMNS[name]))
        return typed.alias(name)

    return answers.select("*", *map(column, standard))


TYPED_COLUMNS = {"value_text": "string", "value_date": "date", "value_integer": "bigint",
                 "value_number": "decimal(38,10)", "value_bool": "boolean",
                 "value_list": "array<string>", "value_min": "decimal(38,10)",
                 "value_max": "decimal(38,10)"}


def typed_answers(members: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Every answer with its typed columns; ``rules`` as for :func:`typed_columns`."""
    return typed_columns(all_answers(members), rules).select(
        *ANSWER_KEY, "project_id", "question_id", "response_type", "value", *TYPED_COLUMNS)


def reject_target() -> "F.Column":
    """Name of the typed column an answer's type expects, for checked types."""
    rt = F.col("response_type")
    return (F.when(rt == "type_date", F.lit("value_date"))
            .when(rt == "type_integer", F.lit("value_integer"))
            .when(rt.isin("type_numeric", "type_percentage"), F.lit("value_number"))
            .when(rt.isin(*schemas.BOOLEAN_TYPES), F.lit("value_bool"))
            .when(rt.isin(*schemas.LIST_TYPES), F.lit("value_list"))
            .when(rt == "type_bookends", F.lit("value_min")))


def is_rejected() -> "F.Column":
    """A non-blank value of a checked type that leaves its typed column null."""
    target = reject_target()
    missing = (F.when(target == "value_date", F.col("value_date").isNull())
               .when(target == "value_integer", F.col("value_integer").isNull())
               .when(target == "value_number", F.col("value_number").isNull())
               .when(target == "value_bool", F.col("value_bool").isNull())
               .when(target == "value_list", F.col("value_list").isNull())
               .when(target == "value_min",
                     F.col("value_min").isNull() | F.col("value_max").isNull()))
    return F.coalesce(target.isNotNull() & ~qf.is_blank(F.col("value")) & missing, F.lit(False))


def typed_answer_rejects(members: DataFrame) -> DataFrame:
    """Answers whose value does not fit their declared type."""
    return (typed_columns(all_answers(members)).where(is_rejected())
            .select(*ANSWER_KEY, "project_id", "question_id", "response_type", "value",
                    reject_target().alias("target")))


def choice_options(members: DataFrame) -> DataFrame:
    """One row per chosen option of each multiple-choice answer."""
    answers = all_answers(members).where(F.col("response_type") == "type_checkbox")
    return (answers.select(*ANSWER_KEY, "project_id", "question_id",
                           json_string_array(F.col("value")).alias("options"))
            .select(*ANSWER_KEY, "project_id", "question_id",
                    F.posexplode("options").alias("option_pos", "option")))


def response_type_profile(members: DataFrame) -> DataFrame:
    """Per response type as written: answers, null values and values failing typing."""
    typed = typed_columns(all_answers(members))
    return (typed.groupBy("response_type")
            .agg(F.count(F.lit(1)).alias("n_answers"),
                 F.count_if(F.col("value").isNull()).alias("n_null"),
                 F.count_if(is_rejected()).alias("n_rejected")))


# ------------------------------------------------------------ repeats, changes

def repeated_response_records(members: DataFrame) -> DataFrame:
    """Records repeating an earlier record of the same file, compared as parsed JSON.

    The equality key is a SHA-256 of the record's canonical JSON (sorted keys,
    no insignificant white space), so the shuffle carries 32 bytes per record
    instead of the record; the group is bounded by one file's records.
    """
    recs = parsed_response_elements(members, with_text=True).select(
        "export_id", "member_pos", "record_pos",
        F.sha2(F.coalesce(qf.canonical_json(F.col("element")), F.col("element")), 256)
        .alias("h"))
    w = Window.partitionBy("export_id", "member_pos", "h")
    return (recs.withColumn("first_pos", F.min("record_pos").over(w))
            .where(F.col("record_pos") > F.col("first_pos"))
            .select("export_id", "member_pos", "record_pos", "first_pos"))


ANSWER_IDENTITY = ("section_id", "subsection_id", "sequence_id", "question_id")


def answer_changes(members: DataFrame) -> DataFrame:
    """Answers added, removed or changed between consecutive exports of a project.

    Per (project, archive) each answer key keeps its last occurrence; each
    archive is then compared with the project's previous archive holding a
    response file. Value compares as exact text (null-safe), table_data as
    parsed JSON.

    The answer state is computed once and meets a small per-archive table
    of (previous, next) archives: every state row speaks for its archive
    (as the newer side) and for the next archive (as the older side), and
    one grouped aggregate per (project, archive, key) lines the two sides up.
    The archive sequence comes from a key-only parse; windows there are per
    project, bounded by how often a project was exported.
    """
    archives = response_keys(members).select("project_id", "export_id").distinct()
    order = Window.partitionBy("project_id").orderBy("export_id")
    links = archives.select("project_id", "export_id",
                            F.lag("export_id").over(order).alias("prev_export_id"),
                            F.lead("export_id").over(order).alias("next_export_id"))

    last = F.max_by(F.struct(F.col("value"),
                             qf.canonical_json(F.col("table_data")).alias("td")),
                    F.struct("member_pos", "record_pos", "answer_pos"))
    state = (answer_rows(response_record_rows(members))
             .groupBy("project_id", "export_id", *ANSWER_IDENTITY).agg(last.alias("s")))
    roles = F.filter(F.array(
        F.when(F.col("prev_export_id").isNotNull(),
               F.struct(F.col("export_id").alias("pair"), F.col("prev_export_id").alias("prev"),
                        F.lit(True).alias("newer"))),
        F.when(F.col("next_export_id").isNotNull(),
               F.struct(F.col("next_export_id").alias("pair"), F.col("export_id").alias("prev"),
                        F.lit(False).alias("newer")))), lambda r: r.isNotNull())
    sides = (state.join(links, ["project_id", "export_id"])
             .select("project_id", *ANSWER_IDENTITY, "s", F.explode(roles).alias("r")))
    lined = (sides.groupBy("project_id", F.col("r.pair").alias("export_id"),
                           F.col("r.prev").alias("prev_export_id"), *ANSWER_IDENTITY)
             .agg(F.max(F.when(F.col("r.newer"), F.struct(F.lit(1).alias("x"), "s"))).alias("n"),
                  F.max(F.when(~F.col("r.newer"), F.struct(F.lit(1).alias("x"), "s")))
                  .alias("o")))
    new_s, old_s = F.col("n.s"), F.col("o.s")
    change = (F.when(F.col("n").isNull(), F.lit("removed"))
              .when(F.col("o").isNull(), F.lit("added"))
              .when(~new_s["value"].eqNullSafe(old_s["value"])
                    | ~new_s["td"].eqNullSafe(old_s["td"]), F.lit("changed")))
    return (lined.select("project_id", "export_id", "prev_export_id", *ANSWER_IDENTITY,
                         change.alias("change"), old_s["value"].alias("old_value"),
                         new_s["value"].alias("new_value"))
            .where(F.col("change").isNotNull()))
