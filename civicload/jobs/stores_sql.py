"""Plain SQL statements of what the jobs in ``stores`` return, used to test them (conventions as in ``reference_sql``)."""

from civicload.jobs.reference_sql import _CLEAN_D, _CURRENT, _FLAT, _TOKENS, _dedup_d

_COLUMNS = "t_product AS product, t_issue AS issue, t_company AS company, t_state AS state, t_via AS submitted_via, t_date AS date_received"



def _current(*fields: str) -> str:
    """Current complaints; of rows that tie, that with the smallest values of some raw fields, NULL first."""
    return _CURRENT.replace(") AS rn", "".join(f", r.{f} NULLS FIRST" for f in fields) + ") AS rn")


_FIELDS = ["sub_product", "zip_code", "tags", "company_response_to_consumer"]

COMPLAINT_STAR_SCHEMA = f"""WITH {_CURRENT}, {_FLAT}, {_CLEAN_D}, {_dedup_d(False)},
p AS (SELECT * FROM dedup_d QUALIFY row_number() OVER (PARTITION BY zipcode ORDER BY "RowID") = 1),
c AS (SELECT *, CASE WHEN regexp_full_match(zip_code, '[0-9]{{5}}') THEN CAST(zip_code AS INTEGER) END AS zip FROM cur)
SELECT id, {_COLUMNS}, p.zipcode, p.major_city, p.county, p.population_2019 FROM c LEFT JOIN p ON c.zip = p.zipcode"""

SEARCH_NARRATIVES = f"""WITH {_CURRENT.replace("r.line_no DESC,", "r.line_no DESC, r.consumer_complaint_narrative NULLS LAST,")},
d AS (SELECT id, regexp_extract_all(lower(consumer_complaint_narrative), '\\p{{L}}+') AS words FROM cur
      WHERE consumer_complaint_narrative IS NOT NULL AND consumer_complaint_narrative NOT IN ({_TOKENS})),
a AS (SELECT count(*) AS docs, avg(len(words)) AS mean FROM d),
q AS (SELECT unnest(['identity', 'theft']) AS word),
h AS (SELECT id, word, len(words) AS length, len(list_filter(words, lambda w: w = word)) AS f FROM d, q WHERE list_contains(words, word)),
n AS (SELECT word, count(*) AS n FROM h GROUP BY 1)
SELECT id, sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)) AS score
FROM h JOIN n USING (word), a GROUP BY id HAVING count(*) = 2"""

PUBLISH_CONSENTED_NARRATIVES = f"""WITH {_current("consumer_consent_provided", "consumer_complaint_narrative")}
SELECT id, t_product AS product, consumer_complaint_narrative AS narrative FROM cur
WHERE consumer_consent_provided = 'Consent provided' AND consumer_complaint_narrative NOT IN ({_TOKENS})"""

ADD_COMPLAINT_FIELDS = f"""WITH {_current(*_FIELDS)}
SELECT s.*, """ + ", ".join(
    f"CASE WHEN cur.{c} NOT IN ({_TOKENS}) THEN cur.{c} END AS {c}" for c in _FIELDS
) + " FROM stored_complaints s LEFT JOIN cur ON s.id = cur.id"

LOAD_COMPLAINTS_WITH_RESPONSES = f"""WITH {_current("company_response_to_consumer")}
SELECT * RENAME (submitted_via AS channel), CAST(NULL AS VARCHAR) AS company_response FROM stored_complaints
UNION ALL
SELECT id, {_COLUMNS}, CASE WHEN company_response_to_consumer NOT IN ({_TOKENS}) THEN company_response_to_consumer END
FROM cur WHERE NOT EXISTS (SELECT 1 FROM stored_complaints s WHERE s.id = cur.id)"""
