"""Plain SQL statements of what the pipeline jobs return, used to test them.

Each constant is one self-contained query over the source tables registered
as views under their own names (``complaint_rows``, ``zip_profiles``, ...).
They are written for an embedded analytical SQL engine (DuckDB dialect) and
state the results independently of the DataFrame code: the tests run both and
compare the rows. The shared pieces below are SQL text, composed into the
per-job statements at the bottom.
"""

# Values a CSV reader treats as missing, matched exactly.
_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def _text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


_ID = (
    "CASE WHEN regexp_full_match(complaint_id, '[0-9]+(\\.[0-9]*)?') "
    "AND TRY_CAST(regexp_extract(complaint_id, '^([0-9]+)', 1) AS HUGEINT) <= 2147483647 "
    "THEN CAST(TRY_CAST(regexp_extract(complaint_id, '^([0-9]+)', 1) AS HUGEINT) AS INTEGER) END"
)

_DATE = (
    "CASE WHEN regexp_full_match(date_received, '\\d{4}-\\d{2}-\\d{2}') "
    "THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match(date_received, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN CAST(try_strptime(date_received, '%Y-%m-%d %H:%M:%S') AS DATE) "
    "WHEN regexp_full_match(date_received, '\\d{1,2}/\\d{1,2}/\\d{4}') "
    "THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE) END"
)

# Typed complaint rows (accepted ids only), repeats kept.
_TYPED = f"""
typed AS (
  SELECT * FROM (
    SELECT source_file, line_no, {_ID} AS id,
           {_text('product')} AS product, {_text('issue')} AS issue,
           {_text('company')} AS company, {_text('state')} AS state,
           {_text('submitted_via')} AS submitted_via, {_DATE} AS date_received
    FROM complaint_rows
  ) WHERE id IS NOT NULL
)"""

_CLEAN_C = """
clean_c AS (
  SELECT id, product, issue, company, state, submitted_via, date_received
  FROM typed WHERE state IS NOT NULL AND product IS NOT NULL
)"""


def _dedup_c(fold: bool) -> str:
    k = (lambda c: f"lower(rtrim({c}))") if fold else (lambda c: c)
    keys = ", ".join(k(c) for c in ("product", "issue", "company", "state"))
    return f"""
dedup_c AS (
  SELECT id, product, issue, company, state, submitted_via, date_received FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys}
      ORDER BY id ASC NULLS LAST, date_received ASC NULLS LAST, submitted_via ASC NULLS LAST,
        product ASC NULLS LAST, issue ASC NULLS LAST, company ASC NULLS LAST, state ASC NULLS LAST) AS rn
    FROM clean_c) WHERE rn = 1
)"""


_BANDS = [
    "0_4", "5_9", "10_14", "15_19", "20_24", "25_29", "30_34", "35_39", "40_44",
    "45_49", "50_54", "55_59", "60_64", "65_69", "70_74", "75_79", "80_84", "85_Plus",
]

_FLAT_COLS = ",\n    ".join(
    ["zipcode", "major_city", "state", "lat", "lng", "county",
     'CAST(population_by_gender.summary.total."2010_census" AS BIGINT) AS population_2010_census',
     'CAST(population_by_gender.summary.total."2019" AS BIGINT) AS population_2019']
    + [f'median_age.{g}."2019" AS median_age_{g}_2019' for g in ("total", "male", "female")]
    + [f'CAST(population_by_age.total."{b}"."{v}" AS BIGINT) AS population_{b}_{v}'
       for b in _BANDS for v in ("2019", "2010_census")]
)

# Flattened records of files whose first non-blank byte is '['.
_FLAT = f"""
refused AS (
  SELECT path FROM landed_files
  WHERE kind = 'demographics'
    AND coalesce(substr(ltrim(decode(first_bytes), ' ' || chr(9) || chr(10) || chr(13)), 1, 1), '') <> '['
),
flat AS (
  SELECT {_FLAT_COLS}
  FROM zip_profiles WHERE source_file NOT IN (SELECT path FROM refused)
)"""

_CLEAN_D = """
clean_d AS (
  SELECT TRY_CAST(zipcode AS INTEGER) AS zipcode, major_city, state,
         coalesce(lat, 0.0) AS lat, coalesce(lng, 0.0) AS lng, county,
         CAST(population_2010_census AS INTEGER) AS population_2010_census,
         CAST(population_2019 AS INTEGER) AS population_2019,
         CAST(population_0_4_2019 AS INTEGER) AS population_0_4_2019,
         CAST(population_5_9_2019 AS INTEGER) AS population_5_9_2019,
         CAST(population_10_14_2019 AS INTEGER) AS population_10_14_2019,
         CAST(population_15_19_2019 AS INTEGER) AS population_15_19_2019,
         CAST(population_20_24_2019 AS INTEGER) AS population_20_24_2019,
         CAST(row_number() OVER (PARTITION BY zipcode ORDER BY
           major_city ASC NULLS FIRST, state ASC NULLS FIRST, coalesce(lat, 0.0), coalesce(lng, 0.0),
           county ASC NULLS FIRST,
           CAST(population_2010_census AS INTEGER) ASC NULLS FIRST,
           CAST(population_2019 AS INTEGER) ASC NULLS FIRST,
           CAST(population_0_4_2019 AS INTEGER) ASC NULLS FIRST,
           CAST(population_5_9_2019 AS INTEGER) ASC NULLS FIRST,
           CAST(population_10_14_2019 AS INTEGER) ASC NULLS FIRST,
           CAST(population_15_19_2019 AS INTEGER) ASC NULLS FIRST,
           CAST(population_20_24_2019 AS INTEGER) ASC NULLS FIRST) AS INTEGER) AS "RowID"
  FROM flat WHERE state IS NOT NULL AND county IS NOT NULL
)"""


def _dedup_d(fold: bool) -> str:
    k = (lambda c: f"lower(rtrim({c}))") if fold else (lambda c: c)
    keys = ", ".join(["zipcode"] + [k(c) for c in ("major_city", "state", "county")])
    return f"""
dedup_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY "RowID") AS rn FROM clean_d
  ) WHERE rn = 1
)"""


def _merge(fold: bool) -> str:
    k = (lambda c: f"lower(rtrim({c}))") if fold else (lambda c: c)
    return f"""
SELECT d.zipcode, d.major_city, d.state AS demographics_state, d.county,
       c.product, c.issue, c.company, c.state AS complaints_state, c.date_received
FROM dedup_d d LEFT JOIN dedup_c c ON {k('d.state')} = {k('c.state')}"""


INGEST_COMPLAINTS = f"WITH {_TYPED}\nSELECT * FROM typed"

CLEAN_COMPLAINTS = f"WITH {_TYPED}, {_CLEAN_C}\nSELECT * FROM clean_c"

DEDUP_COMPLAINTS = f"WITH {_TYPED}, {_CLEAN_C}, {_dedup_c(False)}\nSELECT * FROM dedup_c"

_TIES = [
    *[_text(f"r.{c}") for c in ("product", "issue", "company", "state", "submitted_via")], _DATE,
    "r.zip_code", "r.tags", "r.date_sent_to_company", "r.company_response_to_consumer", "r.timely_response",
    "r.consumer_complaint_narrative",
]

# For each accepted id, its most recent delivery with typed and raw fields.
# Ties (same landing time and line) go to the greater path, then the smaller values.
_CURRENT = f"""
cur AS (
  SELECT * EXCLUDE (rn, landed_at) FROM (
    SELECT r.*, {_ID} AS id,
           {_text('r.product')} AS t_product, {_text('r.company')} AS t_company,
           {_text('r.state')} AS t_state, {_text('r.submitted_via')} AS t_via,
           {_text('r.issue')} AS t_issue, {_DATE} AS t_date, l.landed_at,
           row_number() OVER (PARTITION BY {_ID} ORDER BY l.landed_at DESC NULLS LAST, r.line_no DESC,
             r.source_file DESC, {", ".join(c + " NULLS FIRST" for c in _TIES)}) AS rn
    FROM complaint_rows r
    LEFT JOIN (SELECT path, max(landed_at) AS landed_at FROM landed_files GROUP BY path) l
      ON r.source_file = l.path
  ) WHERE id IS NOT NULL AND rn = 1
)"""

CURRENT_COMPLAINTS = f"""WITH {_CURRENT}
SELECT id, t_product AS product, t_issue AS issue, t_company AS company, t_state AS state,
       t_via AS submitted_via, t_date AS date_received FROM cur"""

INGEST_DEMOGRAPHICS = f"WITH {_FLAT}\nSELECT * FROM flat"

CLEAN_DEMOGRAPHICS = f"WITH {_FLAT}, {_CLEAN_D}\nSELECT * FROM clean_d"

DEDUP_DEMOGRAPHICS = f"WITH {_FLAT}, {_CLEAN_D}, {_dedup_d(False)}\nSELECT * FROM dedup_d"

DEDUP_DEMOGRAPHICS_AS_WRITTEN = f"""WITH {_FLAT}, {_CLEAN_D},
doomed AS (
  SELECT "RowID" FROM (
    SELECT "RowID", row_number() OVER (PARTITION BY zipcode, major_city, state, county ORDER BY "RowID") AS rn
    FROM clean_d) WHERE rn > 1
)
SELECT * FROM clean_d c WHERE NOT EXISTS (SELECT 1 FROM doomed x WHERE x."RowID" = c."RowID")"""

MERGE_BY_STATE = (
    f"WITH {_TYPED}, {_CLEAN_C}, {_dedup_c(False)}, {_FLAT}, {_CLEAN_D}, {_dedup_d(False)}" + _merge(False)
)

MERGE_BY_STATE_IGNORE_CASE = (
    f"WITH {_TYPED}, {_CLEAN_C}, {_dedup_c(True)}, {_FLAT}, {_CLEAN_D}, {_dedup_d(True)}" + _merge(True)
)
