"""Reference SQL (DuckDB dialect) stating what the main jobs return.

Each constant is one query over the landed tables registered as views under
their table names. They are written independently of the Spark operators,
from flat SQL over the same rules, and the test suite compares each job's
output with its statement here. The shared fragments below are the rules
that many jobs build on (integer keys, leading dates, member parsing).
"""

from __future__ import annotations

# Integer keys: optional sign and digits, surrounding white space allowed.
_INT = r"TRY_CAST(regexp_extract({x}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"
# Dates: the leading YYYY-MM-DD when it is a real calendar date.
_DATE = r"TRY_CAST(regexp_extract({x}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)"


def _int(x: str) -> str:
    return _INT.format(x=x)


def _date(x: str) -> str:
    return _DATE.format(x=x)


TYPED_LISTING = f"""
typed_listing AS (
  SELECT pull_id, pulled_at, record_pos, {_int('id')} AS id, {_int('entity_id')} AS entity_id,
         entity_name, template_name, status, {_date('created_at')} AS created_at,
         {_date('started_at')} AS started_at, {_date('completed_at')} AS completed_at,
         custom_fields
  FROM project_listing
  WHERE {_int('id')} IS NOT NULL)"""

CURRENT = TYPED_LISTING + """,
current_projects AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
                                 ORDER BY pulled_at DESC, pull_id DESC, record_pos DESC) AS rn
    FROM typed_listing) WHERE rn = 1)"""

PROJECT_VIEW = ("id, entity_id, entity_name, template_name, status, created_at, started_at, "
                "completed_at")

LISTING_TYPED_SQL = "WITH " + TYPED_LISTING + "\nSELECT * FROM typed_listing"

CURRENT_PROJECTS_SQL = "WITH " + CURRENT + "\nSELECT * FROM current_projects"

FILTER_TEMPLATE_SQL = ("WITH " + CURRENT + f"\nSELECT {PROJECT_VIEW} FROM current_projects "
                       "WHERE template_name = 'ESG Questionnaire'")

FILTER_STATUS_SQL = ("WITH " + CURRENT + f"\nSELECT {PROJECT_VIEW} FROM current_projects "
                     "WHERE lower(trim(status)) IN ('completed', 'approved')")

FILTER_DATES_SQL = ("WITH " + CURRENT + f"\nSELECT {PROJECT_VIEW} FROM current_projects "
                    "WHERE completed_at BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'")

TRAILING_YEAR_COMPLETED_SQL = (
    "WITH " + CURRENT + f"\nSELECT {PROJECT_VIEW} FROM current_projects "
    "WHERE lower(trim(status)) = 'completed' "
    "AND completed_at BETWEEN DATE '2026-12-01' - INTERVAL 365 DAY AND DATE '2026-12-01'")

STATUS_COUNTS_SQL = ("WITH " + CURRENT + "\nSELECT template_name, status, count(*) AS n_projects "
                     "FROM current_projects GROUP BY ALL")

RESPONSE_PATHS_SQL = (
    "WITH " + CURRENT + "\nSELECT id, entity_name, "
    "CASE WHEN entity_name IS NOT NULL THEN CAST(id AS VARCHAR) || '_' || "
    "replace(entity_name, ' ', '') || '/responses/responses.json' END AS path "
    "FROM current_projects")

CHECK_DATES_SQL = r"""
SELECT export_id, start_date, end_date,
  coalesce(regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           AND TRY_CAST(start_date AS DATE) IS NOT NULL, false) AS start_ok,
  coalesce(regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           AND TRY_CAST(end_date AS DATE) IS NOT NULL, false) AS end_ok,
  coalesce(regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS start_loose,
  coalesce(regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS end_loose
FROM exports"""

STORE_SCAN_SQL = "SELECT * FROM store_entities WHERE PartitionKey = '30000007'"

PRODUCTS_SCAN_SQL = """
SELECT p.product_id, p.firm_id, p.name, p.asset_class, p.currency, f.name AS firm_name
FROM products p LEFT JOIN firms f ON f.firm_id = p.firm_id"""

ARCHIVE_MEMBERS_SQL = """
SELECT export_id, archive, member, member_pos,
  CASE WHEN suffix(member, 'projects.json') THEN 'projects'
       WHEN suffix(member, 'responses.json') THEN 'responses' ELSE 'other' END AS kind,
  octet_length(content) AS n_bytes
FROM export_members"""

UNSAFE_MEMBERS_SQL = r"""
SELECT export_id, member_pos, member FROM export_members
WHERE regexp_matches(member, '^[/\\]') OR regexp_matches(member, '(^|[/\\])\.\.([/\\]|$)')"""

STRIP_DOCUMENTS_NOTES_SQL = """
SELECT export_id, member_pos, member, octet_length(content) AS n_bytes FROM export_members
WHERE NOT list_has_any(string_split(member, '/'), ['documents', 'notes'])"""

# Member parsing: route by suffix, decode UTF-8, accept a JSON array of objects.
MEMBERS = """
decoded AS (
  SELECT export_id, archive, member, member_pos, octet_length(content) AS n_bytes,
         CASE WHEN suffix(member, 'projects.json') THEN 'projects'
              WHEN suffix(member, 'responses.json') THEN 'responses' END AS kind,
         TRY(decode(content)) AS txt
  FROM export_members
  WHERE suffix(member, 'projects.json') OR suffix(member, 'responses.json')),
framed AS (
  SELECT *, CASE WHEN coalesce(json_valid(txt), false) AND json_type(txt) = 'ARRAY'
                  AND coalesce(list_bool_and(list_transform(json_extract(txt, '$[*]'),
                                                            lambda e: json_type(e) = 'OBJECT')), true)
                 THEN json_extract(txt, '$[*]') END AS elems
  FROM decoded),
elements AS (
  SELECT export_id, archive, member, member_pos, kind,
         CAST(unnest(range(len(elems))) AS INTEGER) AS record_pos, unnest(elems) AS e
  FROM framed WHERE elems IS NOT NULL)"""

PROJECT_CTES = f""",
project_elements AS (
  SELECT export_id, member_pos, record_pos, {_int("e->>'id'")} AS id,
         {_int("e->>'entity_id'")} AS entity_id, e->>'entity_name' AS entity_name,
         e->>'template_name' AS template_name, e->>'status' AS status,
         {_date("e->>'created_at'")} AS created_at, {_date("e->>'started_at'")} AS started_at,
         {_date("e->>'completed_at'")} AS completed_at,
         CAST(e->'custom_fields' AS VARCHAR) AS custom_fields
  FROM elements WHERE kind = 'projects'),
project_records AS (
  SELECT * FROM project_elements WHERE id IS NOT NULL AND entity_id IS NOT NULL)"""

PROJECT_RECORDS = MEMBERS + PROJECT_CTES

CHOSEN_CTES = PROJECT_CTES + """,
chosen_lists AS (
  SELECT export_id, max(member_pos) AS member_pos FROM export_members
  WHERE suffix(member, 'projects.json') GROUP BY export_id),
chosen_records AS (
  SELECT r.* FROM project_records r JOIN chosen_lists c USING (export_id, member_pos))"""

CHOSEN = MEMBERS + CHOSEN_CTES

SNAPSHOT_CTES = CHOSEN_CTES + """,
snapshot AS (
  SELECT id, entity_id, entity_name, template_name, status, created_at, started_at,
         completed_at, CAST(entity_id AS VARCHAR) AS PartitionKey,
         CAST(id AS VARCHAR) AS RowKey, export_id
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_id DESC, record_pos DESC)
                  AS rn FROM chosen_records) WHERE rn = 1)"""

SNAPSHOT = MEMBERS + SNAPSHOT_CTES

SNAPSHOT_COLUMNS = ("id, entity_id, entity_name, template_name, status, created_at, "
                    "started_at, completed_at, PartitionKey, RowKey")

RESPONSE_CTES = f""",
response_elements AS (
  SELECT export_id, member, member_pos, record_pos, {_int("e->>'project_id'")} AS project_id,
         e->>'entity_name' AS entity_name, {_int("e->>'section_id'")} AS section_id,
         e->>'section_name' AS section_name, {_int("e->>'subsection_id'")} AS subsection_id,
         e->>'subsection_name' AS subsection_name, {_date("e->>'updated_at'")} AS updated_at,
         e->'response' AS response
  FROM elements WHERE kind = 'responses'),
response_records AS (SELECT * FROM response_elements WHERE project_id IS NOT NULL)"""

RESPONSE_RECORDS = MEMBERS + RESPONSE_CTES

ANSWERS = RESPONSE_RECORDS + f""",
answer_elements AS (
  SELECT *, CAST(unnest(range(len(items))) AS INTEGER) AS answer_pos, unnest(items) AS a
  FROM (SELECT *, json_extract(response, '$[*]') AS items FROM response_records
        WHERE json_type(response) = 'ARRAY')),
answers AS (
  SELECT export_id, member, member_pos, record_pos, answer_pos, project_id, entity_name,
         coalesce(section_id, {_int("a->>'section_id'")}) AS section_id,
         coalesce(section_name, a->>'section_name') AS section_name,
         coalesce(subsection_id, {_int("a->>'subsection_id'")}) AS subsection_id,
         coalesce(subsection_name, a->>'subsection_name') AS subsection_name,
         {_int("a->>'sequence_id'")} AS sequence_id, {_int("a->>'question_id'")} AS question_id,
         a->>'response_type' AS response_type, a->>'text' AS text, a->>'value' AS value,
         a->'table_data' AS table_data
  FROM answer_elements)"""

ANSWER_COLUMNS = ("export_id, member_pos, record_pos, answer_pos, project_id, entity_name, "
                  "section_id, section_name, subsection_id, subsection_name, sequence_id, "
                  "question_id, response_type, text, value")

MALFORMED_MEMBERS_SQL = ("WITH " + MEMBERS + "\nSELECT export_id, member_pos, member, n_bytes "
                         "FROM framed WHERE elems IS NULL")

PROJECT_RECORDS_SQL = "WITH " + PROJECT_RECORDS + "\nSELECT * FROM project_records"

RESPONSE_RECORDS_SQL = (
    "WITH " + RESPONSE_RECORDS + "\nSELECT export_id, member, member_pos, record_pos, "
    "project_id, entity_name, section_id, section_name, subsection_id, subsection_name, "
    "updated_at, CAST(coalesce(json_array_length(response), 0) AS INTEGER) AS n_answers "
    "FROM response_records")

FLATTEN_ANSWERS_SQL = "WITH " + ANSWERS + f"\nSELECT {ANSWER_COLUMNS} FROM answers"

LATEST_ANSWERS_SQL = "WITH " + ANSWERS + f""",
latest_files AS (
  SELECT project_id, export_id, member_pos FROM (
    SELECT project_id, export_id, member_pos,
           row_number() OVER (PARTITION BY project_id
                              ORDER BY export_id DESC, member_pos DESC) AS rn
    FROM response_records) WHERE rn = 1)
SELECT {ANSWER_COLUMNS} FROM answers JOIN latest_files USING (project_id, export_id, member_pos)"""

MERGE_SNAPSHOTS_SQL = "WITH " + SNAPSHOT + f"\nSELECT {SNAPSHOT_COLUMNS} FROM snapshot"

TYPED_STORE = f"""
typed_store AS (
  SELECT PartitionKey, RowKey, Timestamp, id, entity_id, entity_name, template_name, status,
         {_date('created_at')} AS created_at, {_date('started_at')} AS started_at,
         {_date('completed_at')} AS completed_at, review_flag
  FROM store_entities)"""

CHANGED_ROWS_SQL = "WITH " + SNAPSHOT + "," + TYPED_STORE + f"""
SELECT {SNAPSHOT_COLUMNS} FROM snapshot s
WHERE NOT EXISTS (
  SELECT 1 FROM typed_store t
  WHERE s.id IS NOT DISTINCT FROM t.id AND s.entity_id IS NOT DISTINCT FROM t.entity_id
    AND s.entity_name IS NOT DISTINCT FROM t.entity_name
    AND s.template_name IS NOT DISTINCT FROM t.template_name
    AND s.status IS NOT DISTINCT FROM t.status
    AND s.created_at IS NOT DISTINCT FROM t.created_at
    AND s.started_at IS NOT DISTINCT FROM t.started_at
    AND s.completed_at IS NOT DISTINCT FROM t.completed_at
    AND s.PartitionKey IS NOT DISTINCT FROM t.PartitionKey
    AND s.RowKey IS NOT DISTINCT FROM t.RowKey)"""

STALE_STORE_KEYS_SQL = "WITH " + SNAPSHOT + """
SELECT t.PartitionKey, t.RowKey, s.PartitionKey AS snapshot_partition_key
FROM store_entities t JOIN snapshot s ON t.RowKey = s.RowKey
WHERE t.PartitionKey <> s.PartitionKey"""

SELECT_BY_IDS_SQL = "WITH " + SNAPSHOT + f"""
SELECT {SNAPSHOT_COLUMNS} FROM snapshot
WHERE id IN (SELECT unnest(project_ids) FROM exports WHERE project_ids IS NOT NULL)"""

ENTITY_CHANGES_SQL = "WITH " + CHOSEN + """
SELECT id, export_id, record_pos, old_entity_id, new_entity_id FROM (
  SELECT id, export_id, record_pos, entity_id AS new_entity_id,
         lag(entity_id) OVER w AS old_entity_id, row_number() OVER w AS n
  FROM chosen_records WINDOW w AS (PARTITION BY id ORDER BY export_id, record_pos))
WHERE n > 1 AND new_entity_id IS DISTINCT FROM old_entity_id"""

PROJECT_STATUS_HISTORY_SQL = "WITH " + CHOSEN + """
SELECT id, export_id, record_pos, status, previous_status FROM (
  SELECT id, export_id, record_pos, status, lag(status) OVER w AS previous_status,
         row_number() OVER w AS n
  FROM chosen_records WINDOW w AS (PARTITION BY id ORDER BY export_id, record_pos))
WHERE n = 1 OR lower(trim(status)) IS DISTINCT FROM lower(trim(previous_status))"""

FIRST_PROJECT_SQL = "WITH " + CHOSEN + """
SELECT export_id, record_pos, id, entity_name FROM (
  SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY record_pos) AS rn
  FROM chosen_records
  WHERE template_name = 'Infrastructure Annual Review' AND lower(trim(status)) = 'completed')
WHERE rn = 1"""

LISTED = """,
listed AS (
  SELECT export_id, id, entity_name, status FROM (
    SELECT *, row_number() OVER (PARTITION BY export_id, id ORDER BY record_pos DESC) AS rn
    FROM chosen_records) WHERE rn = 1)"""

PROJECTS_WITHOUT_RESPONSES_SQL = "WITH " + CHOSEN + LISTED + RESPONSE_CTES + """
SELECT l.export_id, l.id, l.status FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM response_records r
                  WHERE r.export_id = l.export_id AND r.project_id = l.id)"""

ORPHAN_RESPONSES_SQL = "WITH " + CHOSEN + LISTED + RESPONSE_CTES + """
SELECT export_id, member_pos, member, project_id, count(*) AS n_records
FROM response_records r
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.export_id = r.export_id AND l.id = r.project_id)
GROUP BY ALL"""

ATTACH_RESPONSES_SQL = "WITH " + CHOSEN + LISTED + """,
paths AS (
  SELECT export_id, id, CASE WHEN entity_name IS NOT NULL THEN CAST(id AS VARCHAR) || '_' ||
         replace(entity_name, ' ', '') || '/responses/responses.json' END AS path
  FROM listed)
SELECT export_id, id, path,
       EXISTS (SELECT 1 FROM export_members m
               WHERE m.export_id = p.export_id AND m.member = p.path) AS found
FROM paths p"""

UPDATED_IN_WINDOW_SQL = "WITH " + SNAPSHOT + RESPONSE_CTES + """
SELECT s.id, s.status, count(*) AS n_records
FROM snapshot s JOIN response_records r ON r.project_id = s.id
WHERE r.updated_at BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
GROUP BY s.id, s.status"""

FIRMS_SCAN_SQL = """
SELECT firm_id,
  CASE WHEN json_type(listing) = 'OBJECT' THEN listing->>'name' END AS name,
  CASE WHEN json_type(listing) = 'OBJECT' THEN listing->>'country' END AS country,
  CASE WHEN json_type(listing) = 'OBJECT' THEN listing->>'website' END AS website,
  CASE WHEN json_type(listing) = 'OBJECT'
        AND json_type(listing->'aum_usd_mn') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(listing->>'aum_usd_mn' AS DOUBLE) END AS aum_usd_mn
FROM firms"""

SNAPSHOT_AS_OF_SQL = "WITH " + CHOSEN + f""",
archives AS (
  SELECT export_id, row_number() OVER (ORDER BY export_id) AS rn, count(*) OVER () AS n
  FROM (SELECT DISTINCT export_id FROM export_members)),
cutoff AS (SELECT export_id FROM archives WHERE rn = (n - 1) // 2 + 1),
snapshot AS (
  SELECT id, entity_id, entity_name, template_name, status, created_at, started_at,
         completed_at, CAST(entity_id AS VARCHAR) AS PartitionKey, CAST(id AS VARCHAR) AS RowKey
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_id DESC, record_pos DESC)
                  AS rn FROM chosen_records WHERE export_id <= (SELECT export_id FROM cutoff))
  WHERE rn = 1)
SELECT {SNAPSHOT_COLUMNS} FROM snapshot"""

LISTING_SNAPSHOT_MISMATCH_SQL = "WITH " + CURRENT + "," + SNAPSHOT + """
SELECT c.id, c.status AS listing_status, s.status AS snapshot_status, c.pulled_at
FROM current_projects c JOIN snapshot s ON c.id = s.id
WHERE lower(trim(c.status)) IS DISTINCT FROM lower(trim(s.status))"""

LATEST = ANSWERS + """,
latest_files AS (
  SELECT project_id, export_id, member_pos FROM (
    SELECT project_id, export_id, member_pos,
           row_number() OVER (PARTITION BY project_id
                              ORDER BY export_id DESC, member_pos DESC) AS rn
    FROM response_records) WHERE rn = 1),
latest AS (SELECT a.* FROM answers a JOIN latest_files USING (project_id, export_id, member_pos))"""

QUESTION_FILL_RATE_SQL = "WITH " + LATEST + SNAPSHOT_CTES + """
SELECT s.template_name, l.question_id, count(*) AS n_answers,
       count(*) FILTER (WHERE (l.value IS NOT NULL AND trim(l.value) <> '')
                        OR l.response_type IN ('type_grid', 'type_dynamicgrid',
                                               'type_aumtable', 'type_returntable')) AS n_filled
FROM latest l LEFT JOIN snapshot s ON s.id = l.project_id
GROUP BY s.template_name, l.question_id"""

ANSWERS_BY_FIRM_SQL = "WITH " + LATEST + SNAPSHOT_CTES + """
SELECT l.export_id, l.member_pos, l.record_pos, l.answer_pos, l.project_id, l.question_id,
       l.value, s.entity_id, p.name AS product_name, p.asset_class, p.firm_id,
       f.name AS firm_name
FROM latest l LEFT JOIN snapshot s ON s.id = l.project_id
LEFT JOIN products p ON p.product_id = s.entity_id
LEFT JOIN firms f ON f.firm_id = p.firm_id"""

EXPORT_INVENTORY_SQL = "WITH " + CHOSEN + LISTED + RESPONSE_CTES + """,
kinds AS (
  SELECT export_id, count(*) AS n_members,
         count(*) FILTER (WHERE suffix(member, 'projects.json')) AS n_project_lists,
         count(*) FILTER (WHERE suffix(member, 'responses.json')
                          AND NOT suffix(member, 'projects.json')) AS n_response_files,
         count(*) FILTER (WHERE NOT suffix(member, 'projects.json')
                          AND NOT suffix(member, 'responses.json')) AS n_other,
         sum(octet_length(content)) AS n_bytes
  FROM export_members GROUP BY export_id),
orphans AS (
  SELECT export_id, count(*) AS n_orphans FROM (
    SELECT DISTINCT export_id, member_pos, project_id FROM response_records r
    WHERE NOT EXISTS (SELECT 1 FROM listed l
                      WHERE l.export_id = r.export_id AND l.id = r.project_id))
  GROUP BY export_id),
missing AS (
  SELECT export_id, count(*) AS n_missing FROM listed l
  WHERE NOT EXISTS (SELECT 1 FROM response_records r
                    WHERE r.export_id = l.export_id AND r.project_id = l.id)
  GROUP BY export_id),
n_listed AS (SELECT export_id, count(*) AS n_listed FROM listed GROUP BY export_id),
malformed AS (SELECT export_id, count(*) AS n_malformed FROM framed WHERE elems IS NULL
              GROUP BY export_id)
SELECT e.export_id, e.archive,
       coalesce(k.n_members, 0) AS n_members, coalesce(k.n_project_lists, 0) AS n_project_lists,
       coalesce(k.n_response_files, 0) AS n_response_files, coalesce(k.n_other, 0) AS n_other,
       coalesce(k.n_bytes, 0) AS n_bytes, coalesce(nl.n_listed, 0) AS n_listed,
       coalesce(o.n_orphans, 0) AS n_orphans, coalesce(m.n_missing, 0) AS n_missing,
       coalesce(b.n_malformed, 0) AS n_malformed
FROM exports e LEFT JOIN kinds k USING (export_id) LEFT JOIN n_listed nl USING (export_id)
LEFT JOIN orphans o USING (export_id) LEFT JOIN missing m USING (export_id)
LEFT JOIN malformed b USING (export_id)"""
