"""Declared schemas and the fixed vocabularies of the questionnaire service."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, B, TS = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()

# ---------------------------------------------------------------- input tables

EXPORT_MEMBERS = _struct(("export_id", L), ("archive", S), ("member", S), ("member_pos", I),
                         ("modified_at", TS), ("content", BinaryType()))
EXPORTS = _struct(("export_id", L), ("archive", S), ("requested_at", TS), ("start_date", S),
                  ("end_date", S), ("status", S), ("date_type", S), ("exclude_documents", B),
                  ("exclude_notes", B), ("project_ids", ArrayType(L)), ("options", S))
PROJECT_LISTING = _struct(("pull_id", L), ("pulled_at", TS), ("record_pos", I), ("id", S),
                          ("entity_id", S), ("entity_name", S), ("template_name", S),
                          ("status", S), ("created_at", S), ("started_at", S),
                          ("completed_at", S), ("custom_fields", S))
STORE_ENTITIES = _struct(("PartitionKey", S), ("RowKey", S), ("Timestamp", TS), ("id", L),
                         ("entity_id", L), ("entity_name", S), ("template_name", S),
                         ("status", S), ("created_at", S), ("started_at", S),
                         ("completed_at", S), ("review_flag", S))
FIRMS = _struct(("firm_id", L), ("name", S), ("country", S), ("created_at", TS), ("listing", S))
PRODUCTS = _struct(("product_id", L), ("firm_id", L), ("name", S), ("asset_class", S),
                   ("currency", S), ("inception_date", S), ("listing", S))

INPUT_TABLES = {
    "export_members": EXPORT_MEMBERS,
    "exports": EXPORTS,
    "project_listing": PROJECT_LISTING,
    "store_entities": STORE_ENTITIES,
    "firms": FIRMS,
    "products": PRODUCTS,
}

# ------------------------------------------------------- JSON document shapes
# Every scalar is read as text first: ids may arrive quoted, and a typed read
# would silently turn such values into nulls.

PROJECT_RECORD_JSON = _struct(
    ("id", S), ("entity_id", S), ("entity_name", S), ("template_name", S), ("status", S),
    ("created_at", S), ("started_at", S), ("completed_at", S), ("custom_fields", S))

ANSWER_JSON = _struct(
    ("sequence_id", S), ("question_id", S), ("response_type", S), ("text", S), ("value", S),
    ("table_data", S), ("section_id", S), ("section_name", S), ("subsection_id", S),
    ("subsection_name", S))

RESPONSE_RECORD_JSON = _struct(
    ("project_id", S), ("entity_name", S), ("section_id", S), ("section_name", S),
    ("subsection_id", S), ("subsection_name", S), ("updated_at", S),
    ("response", ArrayType(ANSWER_JSON)))

# ------------------------------------------------------------ vocabularies

# Member-name suffixes that route archive members.
PROJECT_LIST_SUFFIX = "projects.json"
RESPONSE_FILE_SUFFIX = "responses.json"
RESPONSE_FILE_TAIL = "/responses/responses.json"

# Project statuses the service reports.
STATUSES = ("Invited", "Started", "Followup", "Completed", "Approved", "NotApproved",
            "ExtensionRequested", "PendingRestart")

# Response-type tags of the questionnaire service, one per answer kind.
RESPONSE_TYPES = (
    "type_attachment", "type_aumtable", "type_dynamicgrid", "type_date", "type_textemail",
    "type_grid", "type_identifier", "type_checkbox", "type_dropdown", "type_bookends",
    "type_numeric", "type_integer", "type_percentage", "type_textphone", "type_text",
    "type_textmultiline", "type_returntable", "type_boolean", "type_noplus",
    "type_booleanplus",
)

GRID_TYPES = ("type_grid", "type_dynamicgrid")
SERIES_TYPES = ("type_aumtable", "type_returntable")
TABLE_TYPES = GRID_TYPES + SERIES_TYPES
TEXT_TYPES = ("type_text", "type_textmultiline", "type_textemail", "type_textphone",
              "type_identifier", "type_dropdown")
BOOLEAN_TYPES = ("type_boolean", "type_noplus", "type_booleanplus")
LIST_TYPES = ("type_checkbox", "type_attachment")

# Keys of a grid's table_data object that describe the grid rather than hold a row.
GRID_RESERVED_KEYS = ("columns", "column_types", "column_options", "rows")

# The answer fields every flattened answer carries, in output order.
ANSWER_COLUMNS = ("project_id", "entity_name", "section_id", "section_name", "subsection_id",
                  "subsection_name", "sequence_id", "question_id", "response_type", "text",
                  "value")

SNAPSHOT_COLUMNS = ("id", "entity_id", "entity_name", "template_name", "status", "created_at",
                    "started_at", "completed_at", "PartitionKey", "RowKey")
STORE_COLUMNS = ("PartitionKey", "RowKey", "Timestamp", "id", "entity_id", "entity_name",
                 "template_name", "status", "created_at", "started_at", "completed_at",
                 "review_flag")
STORE_KEYS = ("PartitionKey", "RowKey")
PROJECT_COLUMNS = ("id", "entity_id", "entity_name", "template_name", "status", "created_at",
                   "started_at", "completed_at")
