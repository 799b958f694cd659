"""Plain SQL statements of the tables the load jobs leave behind, used to test them.

Same conventions as ``reference_sql``: DuckDB dialect, one self-contained
query per job over the source tables registered as views under their names.
"""

from civicload.jobs.reference_sql import (
    CURRENT_COMPLAINTS, MERGE_BY_STATE, _CLEAN_C, _DATE, _ID, _TOKENS, _TYPED, _text,
)

_COLS = "id, product, issue, company, state, submitted_via, date_received"

LOAD_COMPLAINTS_STRICT = f"""WITH {_TYPED},
b AS (SELECT CAST(id AS BIGINT) AS id, product, issue, company, state, submitted_via, date_received FROM typed),
bad AS (SELECT count(*) AS n FROM (
  SELECT id FROM b GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT id FROM b WHERE id IS NULL
  UNION ALL SELECT id FROM b WHERE id IN (SELECT id FROM stored_complaints)))
SELECT {_COLS} FROM stored_complaints
UNION ALL
SELECT {_COLS} FROM b WHERE (SELECT n FROM bad) = 0"""

LOAD_COMPLAINTS_SKIP_EXISTING = f"""WITH {_TYPED},
l AS (SELECT path, min(landed_at) AS first_at FROM landed_files GROUP BY 1),
f AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY id
        ORDER BY l.first_at NULLS LAST, t.line_no) AS n FROM typed t LEFT JOIN l ON t.source_file = l.path) WHERE n = 1)
SELECT {_COLS} FROM stored_complaints
UNION ALL
SELECT CAST(id AS BIGINT), product, issue, company, state, submitted_via, date_received FROM f
WHERE CAST(id AS BIGINT) NOT IN (SELECT id FROM stored_complaints)"""

UPSERT_COMPLAINTS = f"""WITH cur AS ({CURRENT_COMPLAINTS})
SELECT {_COLS} FROM stored_complaints WHERE id NOT IN (SELECT id FROM cur)
UNION ALL
SELECT CAST(id AS BIGINT), product, issue, company, state, submitted_via, date_received FROM cur"""

RESUME_PENDING_LOADS = f"""WITH {_TYPED},
done AS (SELECT DISTINCT f.path FROM load_runs r JOIN landed_files f ON r.file_id = f.file_id
         WHERE r.status = 'succeeded')
SELECT DISTINCT ON (source_file, line_no) * FROM typed WHERE source_file NOT IN (SELECT path FROM done)"""

RELOAD_ARCHIVE = f"""WITH {_TYPED},
p AS (SELECT arg_max(path, (landed_at, file_id)) AS path FROM landed_files WHERE kind = 'complaints')
SELECT DISTINCT ON (source_file, line_no) * FROM typed WHERE source_file = (SELECT path FROM p)"""

REFRESH_MERGED_TABLE = MERGE_BY_STATE
NIGHTLY_REFRESH = MERGE_BY_STATE
EXPORT_MERGED_JDBC = MERGE_BY_STATE

REFRESH_COMPLAINT_RESPONSES = """
SELECT s.id, s.product, r.response FROM stored_complaints s JOIN company_responses r ON s.id = r.complaint_id"""

PUBLISH_COMPLAINTS_BY_MONTH = f"""WITH {_TYPED}, {_CLEAN_C}
SELECT *, CAST(year(date_received) AS INTEGER) AS received_year, CAST(month(date_received) AS INTEGER) AS received_month
FROM clean_c"""

COMPLAINT_CHANGES_SINCE_STORED = f"""WITH cur AS ({CURRENT_COMPLAINTS}),
j AS (SELECT CAST(c.id AS BIGINT) AS id, s.id IS NULL AS is_new,
        list_filter([
          CASE WHEN c.product IS DISTINCT FROM s.product THEN 'product' END,
          CASE WHEN c.issue IS DISTINCT FROM s.issue THEN 'issue' END,
          CASE WHEN c.company IS DISTINCT FROM s.company THEN 'company' END,
          CASE WHEN c.state IS DISTINCT FROM s.state THEN 'state' END,
          CASE WHEN c.submitted_via IS DISTINCT FROM s.submitted_via THEN 'submitted_via' END,
          CASE WHEN c.date_received IS DISTINCT FROM s.date_received THEN 'date_received' END],
          lambda x: x IS NOT NULL) AS diffs
      FROM cur c LEFT JOIN stored_complaints s ON CAST(c.id AS BIGINT) = s.id)
SELECT id, CASE WHEN is_new THEN 'new' WHEN len(diffs) > 0 THEN 'changed' ELSE 'same' END AS change,
       CASE WHEN is_new THEN []::VARCHAR[] ELSE diffs END AS changed_columns
FROM j"""

COMPLAINT_STATUS_UPSERT = f"""WITH cur AS ({CURRENT_COMPLAINTS}),
ids AS (SELECT id FROM stored_complaints UNION SELECT CAST(id AS BIGINT) FROM cur),
l AS (SELECT complaint_id, response, event_time, timely, events FROM (
  SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY event_time DESC, response_id) AS r,
         count(*) OVER (PARTITION BY complaint_id) AS events FROM company_responses) WHERE r = 1)
SELECT ids.id, l.response AS last_response, l.event_time AS last_response_at, l.timely,
       coalesce(l.events, 0) AS responses
FROM ids LEFT JOIN l ON ids.id = l.complaint_id"""

_VALUES = "product, issue, company, state, submitted_via, date_received, company_response"

COMPLAINT_HISTORY = f"""WITH l AS (SELECT path, max(landed_at) AS t FROM landed_files GROUP BY 1),
d AS (
  SELECT {_ID} AS id, {", ".join(f"{_text(c)} AS {c}" for c in ("product", "issue", "company", "state", "submitted_via"))},
         {_DATE} AS date_received, {_text("company_response_to_consumer")} AS company_response, line_no, source_file, t
  FROM complaint_rows LEFT JOIN l ON source_file = path),
f AS (SELECT *, row_number() OVER (PARTITION BY id, t ORDER BY line_no DESC, source_file DESC,
        {", ".join(f"{c} NULLS FIRST" for c in _VALUES.split(", "))}) AS n FROM d WHERE id IS NOT NULL),
v AS (SELECT *, lag(id) OVER w IS NULL OR row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER w AS starts
      FROM f WHERE n = 1 WINDOW w AS (PARTITION BY id ORDER BY t NULLS FIRST))
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, {_VALUES}, t AS valid_from, lead(t) OVER w AS valid_to
FROM v WHERE starts WINDOW w AS (PARTITION BY id ORDER BY t NULLS FIRST)"""

STORE_LOAD_REJECTS = f"""SELECT 'row' AS item, source_file AS path, NULL AS file_id, line_no, complaint_id AS raw_id,
  CASE WHEN complaint_id IS NULL OR complaint_id IN ({_TOKENS}) THEN 'blank'
       WHEN regexp_full_match(complaint_id, '[0-9]+(\\.[0-9]*)?|-0*[1-9][0-9]*(\\.[0-9]*)?') THEN 'out_of_range'
       ELSE 'not_numeric' END AS reason
FROM complaint_rows WHERE {_ID} IS NULL
UNION ALL
SELECT 'file', path, file_id, NULL, NULL, CASE WHEN coalesce(len(member_names), 0) = 0 THEN 'no_member' ELSE 'several_members' END
FROM landed_files WHERE kind = 'complaints' AND coalesce(len(member_names), 0) <> 1
UNION ALL
SELECT 'file', path, file_id, NULL, NULL, 'not_an_array' FROM landed_files
WHERE kind = 'demographics' AND NOT regexp_matches(decode(first_bytes), '^[ \\t\\r\\n]*\\[')"""

MIGRATE_STORED_COMPLAINTS = "SELECT id AS complaint_id, " + ", ".join(
    f"nullif({c}, 'nan') AS {c}" for c in ("product", "issue", "company", "state", "submitted_via")) + ", date_received FROM stored_complaints"
