"""Plain SQL statements of what the report jobs return, used to test them.

Same conventions as ``reference_sql``: DuckDB dialect, one self-contained
query per job over the source tables registered as views under their names.
"""

from civicload.jobs.reference_sql import (
    MERGE_BY_STATE, _CURRENT, _CLEAN_C, _CLEAN_D, _DATE, _FLAT, _FLAT_COLS, _ID, _TOKENS, _TYPED, _dedup_c, _dedup_d, _text,
)

_SENT = _DATE.replace("date_received", "date_sent_to_company")
_NSTATE = "upper(regexp_replace(t_state, '^\\s+|\\s+$', '', 'g'))"

_DEDUPED = f"{_TYPED}, {_CLEAN_C}, {_dedup_c(False)}, {_FLAT}, {_CLEAN_D}, {_dedup_d(False)}"
_PLACES = f"{_FLAT}, {_CLEAN_D}, {_dedup_d(False)}"

COMPLAINT_COUNTS_BY_STATE_PRODUCT = f"""WITH {_CURRENT}
SELECT {_NSTATE} AS state, t_product AS product, count(*) AS complaints
FROM cur WHERE t_state IS NOT NULL AND t_product IS NOT NULL GROUP BY 1, 2"""

COMPLAINTS_PER_CAPITA_BY_STATE = f"""WITH {_CURRENT}, {_PLACES},
c AS (SELECT {_NSTATE} AS state, count(*) AS complaints FROM cur WHERE t_state IS NOT NULL GROUP BY 1),
p AS (SELECT upper(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) AS state,
             CAST(sum(population_2019) AS BIGINT) AS population_2019 FROM dedup_d GROUP BY 1)
SELECT c.state, c.complaints, p.population_2019, c.complaints * 100000.0 / p.population_2019 AS per_100k
FROM c JOIN p ON c.state = p.state WHERE p.population_2019 > 0"""

TOP_COMPANIES_BY_STATE = f"""WITH {_CURRENT},
c AS (SELECT {_NSTATE} AS state, t_company AS company, count(*) AS complaints
      FROM cur WHERE t_state IS NOT NULL AND t_company IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY complaints DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 10"""

MONTHLY_COMPLAINTS_BY_PRODUCT = f"""WITH {_CURRENT}
SELECT CAST(date_trunc('month', t_date) AS DATE) AS month, t_product AS product, count(*) AS complaints
FROM cur WHERE t_date IS NOT NULL AND t_product IS NOT NULL GROUP BY 1, 2"""

COMPANY_TIMELY_RESPONSE_RATE = f"""WITH {_CURRENT}
SELECT t_company AS company, count(*) AS answered, count(*) FILTER (WHERE timely_response = 'Yes') AS timely,
       count(*) FILTER (WHERE timely_response = 'Yes') / count(*) AS timely_rate
FROM cur WHERE t_company IS NOT NULL AND timely_response IN ('Yes', 'No') GROUP BY 1"""

RESPONSE_LAG_BY_PRODUCT = f"""WITH {_CURRENT},
l AS (SELECT t_product AS product, ({_SENT}) - t_date AS lag FROM cur)
SELECT product, count(*) AS complaints, avg(lag) AS mean_lag_days,
       CAST(median(lag) AS DOUBLE) AS median_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l WHERE lag IS NOT NULL AND product IS NOT NULL GROUP BY 1"""

COMPLAINTS_BY_ZIP3_WITH_POPULATION = f"""WITH {_CURRENT}, {_PLACES},
c AS (SELECT substr(zip_code, 1, 3) AS zip3, count(*) AS complaints FROM cur
      WHERE length(zip_code) = 5 AND regexp_matches(zip_code, '^[0-9]{{3}}') GROUP BY 1),
p AS (SELECT substr(lpad(CAST(zipcode AS VARCHAR), 5, '0'), 1, 3) AS zip3, count(*) AS places,
             CAST(sum(population_2019) AS BIGINT) AS population_2019
      FROM dedup_d WHERE zipcode IS NOT NULL GROUP BY 1)
SELECT c.zip3, c.complaints, coalesce(p.places, 0) AS places, p.population_2019
FROM c LEFT JOIN p ON c.zip3 = p.zip3"""

CHANNEL_MIX_BY_YEAR = f"""WITH {_CURRENT},
c AS (SELECT CAST(year(t_date) AS INTEGER) AS year, t_via AS submitted_via, count(*) AS complaints
      FROM cur WHERE t_date IS NOT NULL GROUP BY 1, 2)
SELECT *, complaints / sum(complaints) OVER (PARTITION BY year) AS share FROM c"""

COMPLAINTS_BY_TAG = f"""WITH {_CURRENT},
t AS (SELECT id, unnest(list_distinct(list_filter(
        list_transform(string_split(tags, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
        lambda x: x <> ''))) AS tag
      FROM cur WHERE tags IS NOT NULL AND tags NOT IN ({_TOKENS}))
SELECT tag, count(*) AS complaints FROM t GROUP BY 1"""

ENRICH_COMPLAINTS_WITH_PLACE = f"""WITH {_CURRENT}, {_PLACES},
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY "RowID") AS r
      FROM dedup_d WHERE zipcode IS NOT NULL) WHERE r = 1)
SELECT cur.id, cur.zip_code, p.major_city, p.county, p.state AS place_state, p.population_2019
FROM cur LEFT JOIN p ON regexp_full_match(cur.zip_code, '[0-9]{{5}}') AND TRY_CAST(cur.zip_code AS INTEGER) = p.zipcode"""

COMPANY_RESPONSE_OUTCOMES = f"""WITH {_CURRENT},
c AS (SELECT t_company AS company, {_text('company_response_to_consumer')} AS outcome, count(*) AS complaints
      FROM cur GROUP BY 1, 2)
SELECT *, complaints / sum(complaints) OVER (PARTITION BY company) AS share FROM c"""

NARRATIVE_TERM_COUNTS_BY_PRODUCT = f"""WITH {_CURRENT},
w AS (SELECT id, t_product AS product,
        unnest(list_distinct(regexp_extract_all(lower(consumer_complaint_narrative), '\\p{{L}}+'))) AS word
      FROM cur WHERE t_product IS NOT NULL AND consumer_complaint_narrative IS NOT NULL
        AND consumer_complaint_narrative NOT IN ({_TOKENS})),
c AS (SELECT product, word, count(*) AS complaints FROM w
      WHERE length(word) >= 3 AND NOT regexp_full_match(word, 'x+') GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY product ORDER BY complaints DESC, word) AS INTEGER) AS rank
FROM c) WHERE rank <= 20"""

YEARLY_COMPLAINT_GROWTH_BY_COMPANY = f"""WITH {_CURRENT},
y AS (SELECT t_company AS company, CAST(year(t_date) AS INTEGER) AS year, count(*) AS complaints
      FROM cur WHERE t_company IS NOT NULL AND t_date IS NOT NULL GROUP BY 1, 2)
SELECT a.company, a.year, a.complaints, coalesce(b.complaints, 0) AS prior_year_complaints,
       CASE WHEN coalesce(b.complaints, 0) <> 0 THEN (a.complaints - b.complaints) / b.complaints END AS growth
FROM y a LEFT JOIN y b ON a.company = b.company AND a.year = b.year + 1"""

MONTHLY_COMPLAINTS_BY_COMPANY = f"""WITH {_CURRENT},
m AS (SELECT t_company AS company, CAST(date_trunc('month', t_date) AS DATE) AS month, count(*) AS complaints
      FROM cur WHERE t_company IS NOT NULL AND t_date IS NOT NULL GROUP BY 1, 2)
SELECT a.company, a.month, a.complaints, coalesce(b.complaints, 0) AS prior_month_complaints,
       CASE WHEN coalesce(b.complaints, 0) <> 0 THEN (a.complaints - b.complaints) / b.complaints END AS growth
FROM m a LEFT JOIN m b ON a.company = b.company AND a.month = CAST(b.month + INTERVAL 1 MONTH AS DATE)"""

ROLLING_28D_COMPLAINTS_BY_COMPANY = f"""WITH {_CURRENT},
d AS (SELECT t_company AS company, t_date AS day, count(*) AS n FROM cur
      WHERE t_company IS NOT NULL AND t_date IS NOT NULL GROUP BY 1, 2)
SELECT company, day, CAST(sum(n) OVER (PARTITION BY company ORDER BY day
  RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS complaints_28d FROM d"""

COMPLAINT_SPIKES_BY_COMPANY = f"""WITH {_CURRENT},
d AS (SELECT t_company AS company, t_date AS day, count(*) AS count FROM cur
      WHERE t_company IS NOT NULL AND t_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, coalesce(sum(count) OVER (PARTITION BY company ORDER BY day
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING), 0) / 28.0 AS baseline FROM d)
SELECT company, day, count, baseline FROM b WHERE count >= 10 AND count >= 3 * baseline"""

MERGE_FANOUT_BY_STATE = f"""WITH {_DEDUPED},
p AS (SELECT state, count(*) AS places FROM dedup_d GROUP BY 1),
c AS (SELECT state, count(*) AS complaints FROM dedup_c GROUP BY 1)
SELECT p.state, p.places, coalesce(c.complaints, 0) AS complaints,
       p.places * greatest(1, coalesce(c.complaints, 0)) AS merged_rows
FROM p LEFT JOIN c ON p.state = c.state"""

STATES_WITHOUT_COMPLAINTS = f"""WITH {_DEDUPED}
SELECT state, count(*) AS places FROM dedup_d d
WHERE NOT EXISTS (SELECT 1 FROM dedup_c c WHERE c.state = d.state) GROUP BY 1"""

STATES_WITHOUT_PLACES = f"""WITH {_DEDUPED}
SELECT state, count(*) AS complaints FROM dedup_c c
WHERE NOT EXISTS (SELECT 1 FROM dedup_d d WHERE c.state = d.state) GROUP BY 1"""

DEDUP_COLLAPSE_REPORT = f"""WITH {_TYPED}, {_CLEAN_C}
SELECT product, issue, company, state, min(id) AS surviving_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM clean_c GROUP BY 1, 2, 3, 4"""

PLACES_WITH_DEFAULT_COORDINATES = f"""WITH {_PLACES}
SELECT zipcode, major_city, state, county, lat, lng FROM dedup_d WHERE lat = 0.0 OR lng = 0.0"""

_ALL_FLAT = f"flat_all AS (SELECT {_FLAT_COLS} FROM zip_profiles)"

_BANDS = [
    "0_4", "5_9", "10_14", "15_19", "20_24", "25_29", "30_34", "35_39", "40_44",
    "45_49", "50_54", "55_59", "60_64", "65_69", "70_74", "75_79", "80_84", "85_Plus",
]

AGE_PROFILE_BY_STATE = f"""WITH {_ALL_FLAT},
d AS (SELECT DISTINCT * FROM flat_all WHERE state IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT state, '{b}' AS band, CAST(sum(population_{b}_2019) AS BIGINT) AS population FROM d GROUP BY state"
    for b in _BANDS
)

COUNTY_POPULATION_GROWTH = f"""WITH {_ALL_FLAT},
d AS (SELECT DISTINCT * FROM flat_all WHERE state IS NOT NULL AND county IS NOT NULL
      AND population_2010_census IS NOT NULL AND population_2019 IS NOT NULL),
g AS (SELECT state, county, CAST(sum(population_2010_census) AS BIGINT) AS pop_2010,
             CAST(sum(population_2019) AS BIGINT) AS pop_2019 FROM d GROUP BY 1, 2)
SELECT *, CASE WHEN pop_2010 <> 0 THEN (pop_2019 - pop_2010) / pop_2010 END AS growth FROM g"""

MEDIAN_AGE_BY_STATE = f"""WITH {_FLAT},
d AS (SELECT DISTINCT * FROM flat WHERE state IS NOT NULL)
SELECT state, count(*) AS places, CAST(sum(population_2019) AS BIGINT) AS population_2019,
  sum(median_age_total_2019 * population_2019) FILTER (WHERE median_age_total_2019 IS NOT NULL AND population_2019 > 0)
  / sum(population_2019) FILTER (WHERE median_age_total_2019 IS NOT NULL AND population_2019 > 0) AS weighted_median_age
FROM d GROUP BY 1"""

ZIP_PROFILE_DUPLICATES = f"""WITH {_ALL_FLAT},
r AS (SELECT *, count(*) AS n FROM flat_all GROUP BY ALL)
SELECT zipcode, major_city, state, county, CAST(sum(n) AS BIGINT) AS records, count(*) AS distinct_records
FROM r GROUP BY 1, 2, 3, 4 HAVING sum(n) >= 2"""

FILL_MISSING_ISSUE = f"""WITH {_TYPED}
SELECT * REPLACE (coalesce(issue, 'Unknown') AS issue) FROM typed"""

CHECK_COMPLAINT_KEYS = f"""WITH {_TYPED},
b AS (SELECT CAST(id AS BIGINT) AS id, count(*) AS batch_rows FROM typed GROUP BY 1)
SELECT id, 'repeated' AS problem, batch_rows FROM b WHERE batch_rows > 1
UNION ALL
SELECT id, 'stored' AS problem, batch_rows FROM b WHERE id IN (SELECT id FROM stored_complaints)"""

CHECK_ARCHIVE_MEMBERS = """
SELECT file_id, path, CAST(coalesce(len(member_names), 0) AS INTEGER) AS member_count
FROM landed_files WHERE kind = 'complaints' AND coalesce(len(member_names), 0) <> 1"""

CHECK_TEXT_LENGTHS = f"WITH {_TYPED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {n} AS \"limit\", CAST(max(length({c})) AS INTEGER) AS max_length, "
    f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM typed"
    for c, n in (("product", 255), ("company", 255), ("issue", 255), ("state", 50), ("submitted_via", 50))
)

REJECT_REASON_COUNTS = f"""
SELECT CASE WHEN complaint_id IS NULL OR complaint_id IN ({_TOKENS}) THEN 'blank'
            WHEN regexp_full_match(complaint_id, '[0-9]+(\\.[0-9]*)?') THEN 'out_of_range'
            ELSE 'not_numeric' END AS reason, count(*) AS rows
FROM complaint_rows WHERE ({_ID}) IS NULL GROUP BY 1"""

_RAW_FIELDS = [
    "date_received", "product", "sub_product", "issue", "sub_issue", "consumer_complaint_narrative",
    "company_public_response", "company", "state", "zip_code", "tags", "consumer_consent_provided",
    "submitted_via", "date_sent_to_company", "company_response_to_consumer", "timely_response",
    "consumer_disputed", "complaint_id",
]

COLUMN_MISSING_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IN ({_TOKENS})) AS token_rows, "
    f"count(*) FILTER (WHERE {c} NOT IN ({_TOKENS}) AND regexp_full_match({c}, '\\s+')) AS blank_rows "
    f"FROM complaint_rows"
    for c in _RAW_FIELDS
)

LATE_ARRIVING_COMPLAINTS = f"""WITH {_TYPED},
d AS (SELECT DISTINCT ON (source_file, line_no) * FROM typed WHERE date_received IS NOT NULL),
l AS (SELECT path, CAST(min(landed_at) AS DATE) AS landed_on FROM landed_files GROUP BY 1)
SELECT source_file, line_no, id, date_received, landed_on, CAST(landed_on - date_received AS INTEGER) AS lag_days
FROM d JOIN l ON d.source_file = l.path WHERE landed_on - date_received > 30"""

DEDUP_RESPONSE_EVENTS = """
SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (
  PARTITION BY complaint_id, event_time, response, timely, note ORDER BY response_id) AS r FROM company_responses)
WHERE r = 1"""

LATEST_RESPONSE_PER_COMPLAINT = """
SELECT complaint_id, response_id, event_time, response, timely, events FROM (
  SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY event_time DESC, response_id) AS r,
         count(*) OVER (PARTITION BY complaint_id) AS events FROM company_responses) WHERE r = 1"""

OVERDUE_COMPLAINTS = """WITH a AS (SELECT max(received_at) AS as_of FROM company_responses),
s AS (SELECT c.*, a.as_of FROM company_responses c, a WHERE c.received_at <= a.as_of),
p AS (SELECT complaint_id, min(event_time) OVER (PARTITION BY complaint_id) AS first_event_time,
        event_time, response, as_of,
        row_number() OVER (PARTITION BY complaint_id ORDER BY event_time DESC, response_id) AS r FROM s)
SELECT complaint_id, first_event_time, event_time AS last_event_time, response AS last_response,
       CAST(floor(epoch_us(as_of - first_event_time) / 86400000000) AS INTEGER) AS days_open
FROM p WHERE r = 1 AND response IN ('Acknowledged', 'In progress')
  AND epoch_us(as_of - first_event_time) > 15 * 86400000000"""

ORPHAN_RESPONSES = f"""WITH {_CURRENT}
SELECT response_id, complaint_id, event_time, received_at FROM company_responses r
WHERE NOT EXISTS (SELECT 1 FROM stored_complaints s WHERE s.id = r.complaint_id)
  AND NOT EXISTS (SELECT 1 FROM cur WHERE cur.id = r.complaint_id)"""

RELANDED_ARCHIVES = """
SELECT file_id, path, landed_at, first_value(file_id) OVER w AS first_file_id,
       coalesce(byte_size = first_value(byte_size) OVER w AND checksum = first_value(checksum) OVER w, false)
         AS same_content
FROM landed_files
WINDOW w AS (PARTITION BY path ORDER BY landed_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER w > 1"""

LOAD_STATUS_BY_FILE = """
SELECT f.file_id, f.path, f.kind, count(r.run_id) AS runs, count(*) FILTER (WHERE r.status = 'failed') AS failed_runs,
       arg_max(r.status, (r.started_at, r.run_id)) AS last_status,
       coalesce(bool_or(r.status = 'succeeded'), false) AS loaded
FROM landed_files f LEFT JOIN load_runs r ON f.file_id = r.file_id GROUP BY 1, 2, 3"""

FILE_LOAD_LATENCY = """WITH ok AS (
  SELECT file_id, arg_min(started_at, (started_at, run_id)) AS s, arg_min(finished_at, (started_at, run_id)) AS f
  FROM load_runs WHERE status = 'succeeded' GROUP BY 1)
SELECT l.file_id, CAST(floor(epoch_us(ok.f - l.landed_at) / 1000000) AS BIGINT) AS latency_seconds,
       (SELECT count(*) FROM load_runs r WHERE r.file_id = l.file_id AND r.started_at <= ok.s) AS attempts
FROM landed_files l JOIN ok ON l.file_id = ok.file_id"""

STALLED_LOAD_RUNS = """WITH a AS (SELECT max(started_at) AS as_of FROM load_runs),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY started_at DESC, run_id DESC) AS n,
        coalesce(bool_or(status = 'succeeded') OVER (PARTITION BY file_id ORDER BY started_at, run_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS loaded_before FROM load_runs)
SELECT r.run_id, r.file_id, (SELECT min(path) FROM landed_files f WHERE f.file_id = r.file_id) AS path,
       r.started_at, epoch_us(a.as_of - r.started_at) / 3600000000.0 AS hours_running, r.loaded_before
FROM r, a WHERE r.n = 1 AND r.status = 'running' AND r.finished_at IS NULL
  AND epoch_us(a.as_of - r.started_at) > 6 * 3600000000"""

COMPANY_NAME_VARIANTS = f"""WITH {_TYPED},
s AS (SELECT regexp_replace(regexp_replace(lower(company), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS folded,
             company, count(*) AS n FROM typed WHERE company IS NOT NULL GROUP BY 1, 2)
SELECT folded, count(*) AS variants, sum(n) AS rows, arg_min(company, (-n, company)) AS canonical
FROM s GROUP BY 1 HAVING count(*) >= 2"""

REDELIVERED_COMPLAINTS = f"""WITH g AS (
  SELECT r.source_file, r.line_no, r.company_response_to_consumer AS resp, {_ID} AS id,
         l.first_at, l.last_at
  FROM complaint_rows r LEFT JOIN (SELECT path, min(landed_at) AS first_at, max(landed_at) AS last_at
                                   FROM landed_files GROUP BY 1) l ON r.source_file = l.path),
f AS (SELECT * FROM g WHERE id IS NOT NULL),
firsts AS (SELECT id, source_file, resp FROM (SELECT *, row_number() OVER (PARTITION BY id
             ORDER BY first_at NULLS LAST, source_file, line_no) AS n FROM f) WHERE n = 1),
lasts AS (SELECT id, source_file, resp FROM (SELECT *, row_number() OVER (PARTITION BY id
             ORDER BY last_at DESC NULLS LAST, line_no DESC, source_file DESC) AS n FROM f) WHERE n = 1),
cnt AS (SELECT id, count(DISTINCT source_file) AS deliveries FROM f GROUP BY 1 HAVING count(DISTINCT source_file) >= 2)
SELECT cnt.id, deliveries, firsts.source_file AS first_file, lasts.source_file AS last_file,
       firsts.resp IS DISTINCT FROM lasts.resp AS response_changed
FROM cnt JOIN firsts USING (id) JOIN lasts USING (id)"""

PREVIEW_PROFILES = f"""
SELECT source_file, record_no, {_FLAT_COLS} FROM zip_profiles ORDER BY source_file, record_no LIMIT 5"""

CHECK_PROFILE_ROOTS = """
SELECT file_id, path, nullif(substr(ltrim(decode(first_bytes), ' ' || chr(9) || chr(10) || chr(13)), 1, 1), '') AS first_char
FROM landed_files WHERE kind = 'demographics'
  AND coalesce(substr(ltrim(decode(first_bytes), ' ' || chr(9) || chr(10) || chr(13)), 1, 1), '') <> '['"""

VALIDATE_MERGED_TABLE = f"""WITH m AS ({MERGE_BY_STATE})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_rows, count(DISTINCT {c}) AS distinct_values FROM m"
    for c in ("zipcode", "major_city", "demographics_state", "county", "product", "issue", "company", "complaints_state", "date_received"))

FILL_MISSING_STATES = f"""WITH {_CURRENT},
z AS (SELECT zipcode, state FROM zip_profiles WHERE state IS NOT NULL AND zipcode IS NOT NULL),
a AS (SELECT k, first(state ORDER BY n DESC, state) AS s FROM (SELECT zipcode AS k, state, count(*) AS n FROM z GROUP BY 1, 2) GROUP BY k),
b AS (SELECT k, first(state ORDER BY n DESC, state) AS s FROM (SELECT zipcode[1:3] AS k, state, count(*) AS n FROM z GROUP BY 1, 2) GROUP BY k)
SELECT id, coalesce(t_state, a.s, b.s) AS state,
  CASE WHEN t_state IS NOT NULL THEN 'complaint' WHEN a.s IS NOT NULL THEN 'zip' WHEN b.s IS NOT NULL THEN 'zip3' END AS state_source
FROM cur LEFT JOIN a ON regexp_full_match(zip_code, '[0-9]{{5}}') AND a.k = zip_code
LEFT JOIN b ON length(zip_code) = 5 AND regexp_matches(zip_code, '^[0-9]{{3}}') AND b.k = zip_code[1:3]"""

RECONCILE_ARCHIVE_LOADS = f"""WITH r AS (
  SELECT source_file, count(*) AS n, count(DISTINCT line_no) AS lines,
         greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (line_no > 0) AS missing, count(*) FILTER ({_ID} IS NULL) AS bad
  FROM complaint_rows GROUP BY 1),
p AS (SELECT path, count(*) AS landings, bool_or(file_id IN (SELECT file_id FROM load_runs WHERE status = 'succeeded')) AS loaded
      FROM landed_files WHERE kind = 'complaints' GROUP BY 1)
SELECT path, landings, coalesce(n, 0) AS rows, coalesce(lines, 0) AS lines, coalesce(missing, 0) AS missing_lines,
       coalesce(bad, 0) AS rejected_rows, loaded, loaded AND coalesce(n, 0) > 0 AND missing = 0 AS complete
FROM p LEFT JOIN r ON source_file = path"""

DAILY_OPEN_COMPLAINTS_BY_COMPANY = f"""WITH {_CURRENT},
k AS (SELECT id, t_company AS company, t_date AS opened FROM cur
      UNION ALL SELECT id, company, date_received FROM stored_complaints WHERE id NOT IN (SELECT id FROM cur)),
a AS (SELECT complaint_id, min(CAST(event_time AS DATE)) FILTER (response NOT IN ('Acknowledged', 'In progress')) AS closed
      FROM company_responses GROUP BY 1),
e AS (SELECT company, opened, CASE WHEN closed IS NOT NULL THEN greatest(opened, closed) END AS closed FROM k JOIN a ON id = complaint_id
      WHERE company <> 'nan' AND opened IS NOT NULL),
c AS (SELECT company, opened AS day, 1 AS o, 0 AS c FROM e
      UNION ALL SELECT company, closed, 0, 1 FROM e WHERE closed IS NOT NULL),
d AS (SELECT company, day, sum(o) AS opened, sum(c) AS closed FROM c GROUP BY 1, 2)
SELECT company, day, opened, closed, sum(opened - closed) OVER (PARTITION BY company ORDER BY day) AS open_at_end FROM d"""

COMPLAINT_RATE_BY_PLACE_AGE = f"""WITH {_CURRENT}, {_FLAT},
p AS (SELECT zipcode, population_2019 AS n, CAST(floor(median_age_total_2019 / 10) * 10 AS INTEGER) AS age_group FROM (
  SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY population_2019 DESC, median_age_total_2019) AS rn FROM flat
  WHERE regexp_full_match(zipcode, '[0-9]{{5}}') AND population_2019 IS NOT NULL AND median_age_total_2019 IS NOT NULL) WHERE rn = 1),
g AS (SELECT age_group, sum(n) AS n FROM p GROUP BY 1)
SELECT p.age_group, t_product AS product, count(*) AS complaints, g.n AS population_2019,
       CASE WHEN g.n <> 0 THEN count(*) * 100000.0 / g.n END AS per_100k
FROM cur JOIN p ON zip_code = zipcode JOIN g ON g.age_group = p.age_group WHERE t_product IS NOT NULL GROUP BY 1, 2, g.n"""

COMPLAINT_DENSITY_BY_PLACE = f"""WITH {_CURRENT}, {_PLACES},
o AS (SELECT CAST(zip_code AS INTEGER) AS z, count(*) AS n FROM cur WHERE regexp_full_match(zip_code, '[0-9]{{5}}') GROUP BY 1),
p AS (SELECT zipcode, lat, lng, population_2019 AS people, coalesce(n, 0) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY "RowID") AS k FROM dedup_d WHERE zipcode IS NOT NULL)
  LEFT JOIN o ON z = zipcode WHERE k = 1 AND lat <> 0 AND lng <> 0)
SELECT a.zipcode, sum(b.n) AS complaints, sum(b.people) AS population_2019,
       CASE WHEN sum(b.people) <> 0 THEN sum(b.n) * 100000.0 / sum(b.people) END AS per_100k
FROM p a JOIN p b ON 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2)))) <= 50
GROUP BY 1"""

TIME_TO_FINAL_ANSWER = f"""WITH {_CURRENT},
k AS (SELECT CAST(id AS BIGINT) AS id, t_product AS product, t_date AS received FROM cur),
a AS (SELECT * FROM k UNION ALL SELECT id, product, date_received FROM stored_complaints WHERE id NOT IN (SELECT id FROM k)),
r AS (SELECT complaint_id, min(event_time) FILTER (WHERE response NOT IN ('Acknowledged', 'In progress')) AS final FROM company_responses GROUP BY 1),
d AS (SELECT product, final IS NOT NULL AS closed, greatest(0, CAST(coalesce(final, (SELECT max(event_time) FROM company_responses)) AS DATE) - received) AS days
      FROM a JOIN r ON id = complaint_id WHERE product <> 'nan' AND received IS NOT NULL),
c AS (SELECT DISTINCT product, days FROM d WHERE closed),
n AS (SELECT c.product, c.days, count(*) AS at_risk, count(*) FILTER (WHERE d.closed AND d.days = c.days) AS closed
      FROM c JOIN d ON d.product = c.product AND d.days >= c.days GROUP BY 1, 2)
SELECT n.product, n.days, any_value(n.at_risk), any_value(n.closed), product(1 - m.closed / m.at_risk) AS open_share
FROM n JOIN n m ON m.product = n.product AND m.days <= n.days GROUP BY 1, 2"""
