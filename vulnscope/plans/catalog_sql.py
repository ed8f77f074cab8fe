"""Plain SQL statements (DuckDB dialect) of what the named jobs of :mod:`vulnscope.plans.catalog` return.

Each constant states, in plain SQL over the stored tables (registered as views
under their table names), what one named job returns with the catalog's
standard parameters. Tests run both and compare the rows. The SQL is written
for clarity, not speed: it is a second, independent statement of each result.
"""

from __future__ import annotations

# The record table with NaN scores read as null.
_RECORDS = """
records AS (
  SELECT id, description, reference_urls, published_date, lastmodified_date,
         attack_vector, attack_complexity,
         CASE WHEN isnan(base_score) THEN NULL ELSE base_score END AS base_score,
         base_severity
  FROM vuln_records
)"""

_ORDER = "published_date DESC NULLS LAST, id ASC, lastmodified_date DESC NULLS LAST"


def _numbered(where: str, name: str = "position", score: str = "round(base_score, 1)") -> str:
    return f"""
WITH {_RECORDS}
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS BIGINT) AS {name},
       id, description, published_date, {score} AS base_score, base_severity
FROM records WHERE {where}"""


# Every record, numbered newest first.
ALL_RECORDS_NUMBERED = _numbered("TRUE")

# Rows of one id, newest first.
ID_SEARCH = f"""
WITH {_RECORDS}
SELECT CAST(row_number() OVER (ORDER BY published_date DESC NULLS LAST, lastmodified_date DESC NULLS LAST) AS BIGINT)
         AS position,
       id, description, published_date, round(base_score, 1) AS base_score, base_severity
FROM records WHERE id = 'CVE-2020-20000383'"""

# Description contains 'overflow', ignoring case.
KEYWORD_SEARCH = _numbered("contains(lower(description), lower('overflow'))")

# Description starts with 'sql', ignoring case.
PREFIX_SEARCH = _numbered("starts_with(lower(description), lower('sql'))")

# Description ends with 'issue.', ignoring case.
SUFFIX_SEARCH = _numbered("ends_with(lower(description), lower('issue.'))")

# LIKE '%o_erflow%' with '_' as a one-character wildcard.
WILDCARD_SEARCH = _numbered("lower(description) LIKE '%' || lower('o_erflow') || '%' ESCAPE '\\'")

# Matches of 'sql' repeated 1 + starts + ends times, copies adjacent.
WEIGHTED_KEYWORD_SEARCH = f"""
WITH {_RECORDS},
m AS (
  SELECT *, 1 + CAST(starts_with(lower(description), 'sql') AS INT)
              + CAST(ends_with(lower(description), 'sql') AS INT) AS w
  FROM records WHERE contains(lower(description), 'sql')
),
copies AS (SELECT m.* FROM m, range(1, 4) AS r(k) WHERE r.k <= m.w)
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS BIGINT) AS position,
       id, description, published_date, round(base_score, 1) AS base_score, base_severity
FROM copies"""

# Published 2020-03-01 through 2020-06-30, whole days.
DATE_RANGE_SEARCH = _numbered(
    "published_date >= TIMESTAMP '2020-03-01 00:00:00' AND published_date < TIMESTAMP '2020-07-01 00:00:00'"
)

# Score from 7.0 to 8.9 inclusive.
SCORE_RANGE_SEARCH = _numbered("base_score >= 7.0 AND base_score <= 8.9")

_COMBINED_WHERE = (
    "contains(lower(description), 'overflow')"
    " AND published_date >= TIMESTAMP '2019-06-01 00:00:00'"
    " AND published_date < TIMESTAMP '2021-01-01 00:00:00'"
    " AND base_score <= 9.0"
)

# Whole rows for keyword 'overflow', 2019-06-01..2020-12-31, score at most 9.
COMBINED_SEARCH = f"""
WITH {_RECORDS}
SELECT * FROM records WHERE {_COMBINED_WHERE}"""

# The combined search numbered, unrounded score.
RANKED_SEARCH = _numbered(_COMBINED_WHERE, name="row_num", score="base_score")

# Page 2 (10 a page) of the 'overflow' search.
KEYWORD_SEARCH_PAGE_2 = f"""
SELECT * FROM ({KEYWORD_SEARCH}) WHERE position BETWEEN 11 AND 20"""

# Page 1 of the combined search.
COMBINED_SEARCH_PAGE_1 = f"""
SELECT * FROM ({_numbered(_COMBINED_WHERE)}) WHERE position BETWEEN 1 AND 10"""


def _stats(where: str, weight: str = "1") -> str:
    return f"""
WITH {_RECORDS},
m AS (SELECT CAST(round(base_score * 10) AS BIGINT) AS t, {weight} AS w FROM records WHERE {where}),
a AS (SELECT sum(w) AS c, sum(CASE WHEN t IS NOT NULL THEN w END) AS n, sum(t * w) AS s,
             min(t) AS lo, max(t) AS hi FROM m)
SELECT CAST(coalesce(c, 0) AS BIGINT) AS match_count,
       CASE WHEN n > 0 THEN ((2 * s + n) // (2 * n)) / 10.0 END AS mean_score,
       lo / 10.0 AS min_score, hi / 10.0 AS max_score
FROM a"""


# Statistics of the 'overflow' search.
KEYWORD_SEARCH_STATS = _stats("contains(lower(description), 'overflow')")

# Statistics of 'sql' with each match counted once per pattern met.
WEIGHTED_KEYWORD_STATS = _stats(
    "contains(lower(description), 'sql')",
    "1 + CAST(starts_with(lower(description), 'sql') AS INT) + CAST(ends_with(lower(description), 'sql') AS INT)",
)

# Number of rows matching the combined search.
COMBINED_MATCH_COUNT = f"""
WITH {_RECORDS}
SELECT CAST(count(*) AS BIGINT) AS match_count FROM records WHERE {_COMBINED_WHERE}"""

# Ten newest 2020 records mentioning 'the' and scoring 7 to 10.
FLAGSHIP_SEARCH = f"""
SELECT * FROM ({_numbered(
    "contains(lower(description), 'the') AND base_score BETWEEN 7.0 AND 10.0"
    " AND published_date >= TIMESTAMP '2020-01-01 00:00:00' AND published_date < TIMESTAMP '2021-01-01 00:00:00'"
)}) WHERE position <= 10"""

# Ten newest records, all columns.
TEN_LATEST = f"""
WITH {_RECORDS}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS BIGINT) AS rank, * FROM records
) WHERE rank <= 10"""

_RECENT_SCORED_WHERE = "published_date >= TIMESTAMP '2021-02-04 00:00:00' AND attack_vector IS NOT NULL"
_CRITICAL_ORDER = "base_score DESC NULLS LAST, id ASC, lastmodified_date DESC NULLS LAST"

# Ten highest-scored records since 2021-02-04 with an attack vector.
TEN_MOST_CRITICAL = f"""
WITH {_RECORDS}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_CRITICAL_ORDER}) AS BIGINT) AS rank,
         id, round(base_score, 2) AS base_score, base_severity
  FROM records WHERE {_RECENT_SCORED_WHERE}
) WHERE rank <= 10"""

# Scored records since 2021-02-04.
RECENT_SCORED = f"""
WITH {_RECORDS}
SELECT * FROM records WHERE {_RECENT_SCORED_WHERE}"""

# Both overview lists.
OVERVIEW_LISTS = f"""
WITH {_RECORDS},
latest AS (
  SELECT 'latest' AS list, CAST(row_number() OVER (ORDER BY {_ORDER}) AS BIGINT) AS rank,
         id, published_date, round(base_score, 2) AS base_score, base_severity, attack_vector
  FROM records
),
critical AS (
  SELECT 'critical' AS list, CAST(row_number() OVER (ORDER BY {_CRITICAL_ORDER}) AS BIGINT) AS rank,
         id, published_date, round(base_score, 2) AS base_score, base_severity, attack_vector
  FROM records WHERE {_RECENT_SCORED_WHERE}
)
SELECT * FROM latest WHERE rank <= 10
UNION ALL
SELECT * FROM critical WHERE rank <= 10"""

_NEWEST = "lastmodified_date DESC NULLS LAST"

# Newest version of CVE-2020-20000000.
LOOKUP_NEWEST_VERSION = f"""
WITH {_RECORDS}
SELECT * FROM records WHERE id = 'CVE-2020-20000000'
ORDER BY {_NEWEST} LIMIT 1"""

_SCORE_LABEL = (
    "CASE WHEN base_severity IS NULL THEN 'N/A' "
    "ELSE coalesce(CAST(CAST(round(base_score, 1) AS DECIMAL(4,1)) AS VARCHAR), 'N/A') || ' ' || base_severity END"
)

# Detail page of CVE-2020-20000000.
RECORD_DETAIL_PAGE = f"""
WITH {_RECORDS}
SELECT id, description, published_date, lastmodified_date, attack_complexity,
       {_SCORE_LABEL} AS score_label, coalesce(attack_vector, 'N/A') AS vector_label, reference_urls
FROM records WHERE id = 'CVE-2020-20000000'
ORDER BY {_NEWEST} LIMIT 1"""

# Labels of every row.
ROW_LABELS = f"""
WITH {_RECORDS}
SELECT id, lastmodified_date, {_SCORE_LABEL} AS score_label, coalesce(attack_vector, 'N/A') AS vector_label
FROM records"""

# One row per stored URL.
URL_ROWS = """
SELECT id, lastmodified_date, CAST(u.pos AS BIGINT) AS url_pos, reference_urls[u.pos] AS url
FROM vuln_records, range(1, len(reference_urls) + 1) AS u(pos)"""

# The whole table as the view shows it.
WHOLE_TABLE = f"""
WITH {_RECORDS}
SELECT * FROM records"""


def _value_counts(column: str) -> str:
    return f"""
SELECT {column}, CAST(count(*) AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {column} ASC) AS BIGINT) AS rank
FROM vuln_records WHERE {column} IS NOT NULL GROUP BY {column}"""


# Rows per attack complexity.
COMPLEXITY_COUNTS = _value_counts("attack_complexity")

# Rows per severity.
SEVERITY_COUNTS = _value_counts("base_severity")

# Column profile.
COLUMN_PROFILE = f"""
WITH {_RECORDS}
SELECT * FROM (VALUES
  (1, 'id', 'string'), (2, 'description', 'string'), (3, 'reference_urls', 'array<string>'),
  (4, 'published_date', 'timestamp_ntz'), (5, 'lastmodified_date', 'timestamp_ntz'),
  (6, 'attack_vector', 'string'), (7, 'attack_complexity', 'string'), (8, 'base_score', 'double'),
  (9, 'base_severity', 'string')) AS c(ordinal, column_name, data_type)
CROSS JOIN (SELECT count(*) AS row_count FROM records) n
JOIN (
  SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS ordinal,
         unnest([count(id), count(description), count(reference_urls), count(published_date),
                 count(lastmodified_date), count(attack_vector), count(attack_complexity),
                 count(base_score), count(base_severity)]) AS non_null_count
  FROM records
) k USING (ordinal)"""

# First five rows by id, newest version first.
PREVIEW_FIVE = f"""
WITH {_RECORDS}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY id ASC, lastmodified_date DESC NULLS LAST) AS BIGINT) AS row_no, *
  FROM records
) WHERE row_no <= 5"""

# Ids stored more than once.
DUPLICATE_IDS = f"""
WITH {_RECORDS},
d AS (SELECT DISTINCT * FROM records)
SELECT id, CAST(occurrences AS BIGINT) AS occurrences,
       CAST((SELECT count(*) FROM d WHERE d.id = o.id) AS BIGINT) AS distinct_rows,
       CAST(versions AS BIGINT) AS versions, latest_modified
FROM (
  SELECT id, count(*) AS occurrences, count(DISTINCT lastmodified_date) AS versions,
         max(lastmodified_date) AS latest_modified
  FROM records GROUP BY id HAVING count(*) > 1
) o"""

# Rows whose CVSS v3 columns are partly null.
CVSS_PARTLY_NULL = f"""
WITH {_RECORDS}
SELECT id, lastmodified_date, attack_vector, attack_complexity, base_score, base_severity
FROM records
WHERE (attack_vector IS NULL)::INT + (attack_complexity IS NULL)::INT + (base_score IS NULL)::INT
      + (base_severity IS NULL)::INT BETWEEN 1 AND 3"""

# One row per id, its newest version.
NEWEST_VERSION_PER_ID = f"""
WITH {_RECORDS}
SELECT id, description, reference_urls, published_date, lastmodified_date, attack_vector,
       attack_complexity, base_score, base_severity
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_NEWEST}) AS rn FROM records
) WHERE rn = 1"""


# --- request log -------------------------------------------------------------------------

_DATE_OK = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
_SCORE_OK = "regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?')"


def _typed_date(c: str) -> str:
    return f"CASE WHEN {c} <> '' AND {_DATE_OK.format(c=c)} THEN try_cast({c} AS DATE) END"


def _typed_score(c: str) -> str:
    return f"CASE WHEN {c} <> '' AND {_SCORE_OK.format(c=c)} THEN try_cast({c} AS DOUBLE) END"


# Submitted search forms, typed, with their unreadable fields.
TYPED_SUBMISSIONS = f"""
WITH s AS (
  SELECT DISTINCT ON (request_id) * FROM web_requests WHERE method = 'POST' AND path = '/search'
),
t AS (
  SELECT request_id, session_id, requested_at,
         NULLIF(form_cve_id, '') AS cve_id, NULLIF(form_keyword, '') AS keyword,
         {_typed_date('form_start_date')} AS start_date, {_typed_date('form_end_date')} AS end_date,
         {_typed_score('form_start_score')} AS start_score, {_typed_score('form_end_score')} AS end_score,
         form_start_date, form_end_date, form_start_score, form_end_score
  FROM s
),
f AS (
  SELECT *, list_filter([
      CASE WHEN form_start_date <> '' AND start_date IS NULL THEN 'form_start_date' END,
      CASE WHEN form_end_date <> '' AND end_date IS NULL THEN 'form_end_date' END,
      CASE WHEN form_start_score <> '' AND start_score IS NULL THEN 'form_start_score' END,
      CASE WHEN form_end_score <> '' AND end_score IS NULL THEN 'form_end_score' END], lambda x: x IS NOT NULL) AS invalid_fields
  FROM t
)
SELECT request_id, session_id, requested_at, cve_id, keyword, start_date, end_date, start_score, end_score,
       len(invalid_fields) = 0 AS valid, invalid_fields
FROM f"""

# Each results-page request with the session's latest earlier submission.
RESULTS_SEARCH_LINKS = """
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, session_id, requested_at, page, per_page
  FROM web_requests WHERE method = 'GET' AND path = '/search-results'
),
s AS (
  SELECT DISTINCT ON (request_id) request_id, session_id, requested_at
  FROM web_requests WHERE method = 'POST' AND path = '/search'
),
ranked AS (
  SELECT r.request_id, s.request_id AS search_request_id,
         row_number() OVER (PARTITION BY r.request_id ORDER BY s.requested_at DESC, s.request_id DESC) AS rn
  FROM r JOIN s ON s.session_id = r.session_id AND s.requested_at < r.requested_at
)
SELECT r.request_id, r.session_id, r.requested_at, k.search_request_id, r.page, r.per_page
FROM r LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) k USING (request_id)"""

# Every detail-page request resolved to the newest version of its id.
DETAIL_REQUESTS_RESOLVED = f"""
WITH {_RECORDS},
d AS (
  SELECT DISTINCT request_id, regexp_extract(path, '^/([^/]+)$', 1) AS cve_id
  FROM web_requests
  WHERE method = 'GET' AND regexp_extract(path, '^/([^/]+)$', 1) NOT IN ('', 'search', 'search-results')
),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_NEWEST}) AS rn FROM records
  ) WHERE rn = 1
)
SELECT d.request_id, d.cve_id, n.id IS NOT NULL AS found, n.lastmodified_date,
       CASE WHEN n.id IS NOT NULL THEN {_SCORE_LABEL} END AS score_label,
       CASE WHEN n.id IS NOT NULL THEN coalesce(n.attack_vector, 'N/A') END AS vector_label
FROM d LEFT JOIN newest n ON n.id = d.cve_id"""

# Statistics of every logged search submission, by brute force over all records.
SUBMISSION_STATISTICS = f"""
WITH {_RECORDS},
subs AS ({TYPED_SUBMISSIONS}),
m AS (
  SELECT s.request_id, CAST(round(r.base_score * 10) AS BIGINT) AS t
  FROM subs s JOIN records r ON
        (s.cve_id IS NULL OR r.id = s.cve_id)
    AND (s.keyword IS NULL OR contains(lower(r.description), lower(s.keyword)))
    AND (s.start_date IS NULL OR r.published_date >= CAST(s.start_date AS TIMESTAMP))
    AND (s.end_date IS NULL OR r.published_date < CAST(s.end_date AS TIMESTAMP) + INTERVAL 1 DAY)
    AND (s.start_score IS NULL OR r.base_score >= s.start_score)
    AND (s.end_score IS NULL OR r.base_score <= s.end_score)
  WHERE s.valid
),
a AS (
  SELECT request_id, count(*) AS c, count(t) AS n, sum(t) AS s, min(t) AS lo, max(t) AS hi
  FROM m GROUP BY request_id
)
SELECT subs.request_id, CAST(coalesce(a.c, 0) AS BIGINT) AS match_count,
       CASE WHEN a.n > 0 THEN ((2 * a.s + a.n) // (2 * a.n)) / 10.0 END AS mean_score,
       a.lo / 10.0 AS min_score, a.hi / 10.0 AS max_score
FROM subs LEFT JOIN a USING (request_id)"""

# The rows of every results page, by brute force over all records.
RESULTS_PAGES = f"""
WITH {_RECORDS},
links AS ({RESULTS_SEARCH_LINKS}),
subs AS ({TYPED_SUBMISSIONS}),
asked AS (
  SELECT l.request_id, coalesce(l.page, 1)::HUGEINT AS page, coalesce(l.per_page, 10)::HUGEINT AS size, s.* EXCLUDE (request_id)
  FROM links l JOIN subs s ON s.request_id = l.search_request_id
  WHERE s.valid AND coalesce(l.page, 1) >= 1 AND coalesce(l.per_page, 10) >= 1
),
m AS (
  SELECT s.request_id, s.page, s.size, r.*,
         row_number() OVER (PARTITION BY s.request_id ORDER BY r.published_date DESC NULLS LAST, r.id,
                            r.lastmodified_date DESC NULLS LAST) AS position
  FROM asked s JOIN records r ON
        (s.cve_id IS NULL OR r.id = s.cve_id)
    AND (s.keyword IS NULL OR contains(lower(r.description), lower(s.keyword)))
    AND (s.start_date IS NULL OR r.published_date >= CAST(s.start_date AS TIMESTAMP))
    AND (s.end_date IS NULL OR r.published_date < CAST(s.end_date AS TIMESTAMP) + INTERVAL 1 DAY)
    AND (s.start_score IS NULL OR r.base_score >= s.start_score)
    AND (s.end_score IS NULL OR r.base_score <= s.end_score)
)
SELECT request_id, position, id, published_date, round(base_score, 1) AS base_score, base_severity
FROM m WHERE position > (page - 1) * size AND position <= page * size"""

# Records per logged keyword, publication day and score.
KEYWORD_DAY_SCORES = f"""
WITH {_RECORDS},
k AS (
  SELECT DISTINCT lower(form_keyword) AS keyword FROM web_requests
  WHERE method = 'POST' AND path = '/search' AND form_keyword <> ''
)
SELECT keyword, CAST(published_date AS DATE) AS published_day, base_score, count(*) AS records
FROM k JOIN records r ON contains(lower(r.description), keyword)
GROUP BY ALL"""

# Severity mix per publication month, each id by its newest version.
SEVERITY_BY_MONTH = f"""
WITH {_RECORDS},
newest AS (
  SELECT DISTINCT ON (id) * FROM records
  ORDER BY id, lastmodified_date DESC NULLS LAST, published_date DESC NULLS LAST, base_severity DESC NULLS LAST,
           base_score DESC NULLS LAST
),
d AS (
  SELECT CAST(date_trunc('month', published_date) AS DATE) AS month, base_severity, CAST(round(base_score * 10) AS BIGINT) AS t
  FROM newest WHERE published_date IS NOT NULL
),
grid AS (
  SELECT CAST(m AS DATE) AS month, base_severity
  FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS m FROM d),
       (SELECT DISTINCT base_severity FROM d)
),
c AS (
  SELECT g.month, g.base_severity, count(d.month) AS records, count(t) AS n, sum(t) AS s
  FROM grid g LEFT JOIN d ON d.month = g.month AND d.base_severity IS NOT DISTINCT FROM g.base_severity
  GROUP BY ALL
)
SELECT month, base_severity, records, records / nullif(sum(records) OVER (PARTITION BY month), 0) AS share,
       CASE WHEN n > 0 THEN ((2 * s + n) // (2 * n)) / 10.0 END AS mean_score
FROM c"""

# Searches, later results pages and later detail views of each session.
SESSION_FUNNEL = f"""
WITH u AS (SELECT DISTINCT ON (request_id) * FROM web_requests),
links AS (SELECT * FROM ({RESULTS_SEARCH_LINKS}) WHERE search_request_id IS NOT NULL),
searches AS (
  SELECT session_id, requested_at, request_id,
         (SELECT min(l.requested_at) FROM links l WHERE l.search_request_id = u.request_id) AS shown_at
  FROM u WHERE method = 'POST' AND path = '/search'
),
s AS (
  SELECT session_id, count(*) AS submissions,
         list(CAST(floor(epoch(shown_at - requested_at)) AS BIGINT) ORDER BY requested_at, request_id) AS waits
  FROM searches GROUP BY 1
),
p AS (SELECT session_id, count(*) AS results_pages, min(requested_at) AS first_page FROM links GROUP BY 1),
v AS (
  SELECT u.session_id, count(*) AS detail_views FROM u JOIN p USING (session_id)
  WHERE method = 'GET' AND regexp_extract(path, '^/([^/]+)$', 1) NOT IN ('', 'search', 'search-results')
    AND requested_at > first_page
  GROUP BY 1
)
SELECT session_id, coalesce(submissions, 0) AS submissions, coalesce(results_pages, 0) AS results_pages,
       coalesce(detail_views, 0) AS detail_views, coalesce(waits, []) AS first_results_seconds
FROM (SELECT DISTINCT session_id FROM u) LEFT JOIN s USING (session_id) LEFT JOIN p USING (session_id)
LEFT JOIN v USING (session_id)"""

# The ids that detail pages are asked for, each request once.
_DETAILS = r"""d AS (
  SELECT DISTINCT request_id, session_id, regexp_extract(path, '^/([^/]+)$', 1) AS cve_id
  FROM web_requests
  WHERE method = 'GET' AND regexp_extract(path, '^/([^/]+)$', 1) NOT IN ('', 'search', 'search-results')
)"""

# The ten most relevant records per keyword: word rarity times levelled frequency, over all pairs.
# In lower case, a capital I with a dot is an i and a combining dot, which ends a word.
RELEVANCE = r"""
WITH newest AS (
  SELECT DISTINCT ON (id) id, description FROM vuln_records
  ORDER BY id, lastmodified_date DESC NULLS LAST, description DESC NULLS LAST
),
docs AS (
  SELECT id, regexp_extract_all(lower(replace(description, chr(304), 'i' || chr(775))), '[\p{L}\p{N}]+') AS words FROM newest WHERE description IS NOT NULL
),
totals AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM docs),
f AS (SELECT id, len(words) AS length, word, count(*) AS times FROM docs, unnest(words) AS w(word) GROUP BY ALL),
rarity AS (SELECT word, ln(1 + (any_value(total) - count(*) + 0.5) / (count(*) + 0.5)) AS rarity FROM f, totals GROUP BY word),
k AS (
  SELECT DISTINCT lower(form_keyword) AS keyword FROM web_requests
  WHERE method = 'POST' AND path = '/search' AND form_keyword <> ''
),
kw AS (SELECT DISTINCT keyword, word FROM k, unnest(regexp_extract_all(keyword, '[\p{L}\p{N}]+')) AS w(word)),
s AS (
  SELECT keyword, id, round(sum(rarity * 2.2 * times / (times + 0.3 + 0.9 * length / mean)), 10) AS relevance
  FROM kw JOIN f USING (word) JOIN rarity USING (word), totals GROUP BY ALL
)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY relevance DESC, id) AS position, id, relevance
FROM s QUALIFY position <= 10"""

# The ten records with the most similar sessions, from all pairs of records of a session.
ALSO_VIEWED = f"""
WITH {_DETAILS},
v AS (SELECT DISTINCT session_id, cve_id FROM d WHERE cve_id IN (SELECT id FROM vuln_records)),
n AS (SELECT cve_id, count(*) AS sessions FROM v GROUP BY 1),
p AS (
  SELECT a.cve_id, b.cve_id AS other_id, count(*) AS both_sessions
  FROM v a JOIN v b ON a.session_id = b.session_id AND a.cve_id <> b.cve_id GROUP BY ALL
),
s AS (
  SELECT p.*, both_sessions / (x.sessions + y.sessions - both_sessions) AS similarity
  FROM p JOIN n x ON x.cve_id = p.cve_id JOIN n y ON y.cve_id = other_id
)
SELECT cve_id, row_number() OVER (PARTITION BY cve_id ORDER BY similarity DESC, both_sessions DESC, other_id) AS position,
       other_id, both_sessions, similarity
FROM s QUALIFY position <= 10"""

# The stored ids with the fewest typing errors, over all pairs of similar length.
NEAREST_IDS = f"""
WITH {_DETAILS},
asked AS (
  SELECT cve_id FROM d UNION SELECT form_cve_id FROM web_requests WHERE method = 'POST' AND form_cve_id <> ''
),
stored AS (SELECT DISTINCT id FROM vuln_records),
p AS (
  SELECT cve_id, id AS suggested_id, levenshtein(lower(trim(cve_id, ' ')), lower(trim(id, ' '))) AS edits
  FROM asked JOIN stored ON abs(length(trim(cve_id, ' ')) - length(trim(id, ' '))) <= 2
  WHERE cve_id NOT IN (SELECT id FROM stored)
)
SELECT * FROM p WHERE edits <= 2 QUALIFY edits = min(edits) OVER (PARTITION BY cve_id)"""

# Requests of a session without a pause of half an hour.
VISITS = f"""
WITH {_DETAILS},
u AS (SELECT DISTINCT ON (request_id) request_id, session_id, requested_at FROM web_requests),
t AS (
  SELECT *, coalesce(requested_at - lag(requested_at) OVER s >= INTERVAL 30 MINUTE, true) AS starts
  FROM u WINDOW s AS (PARTITION BY session_id ORDER BY requested_at, request_id)
),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS visit FROM t)
SELECT n.session_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       count(DISTINCT cve_id) AS records_viewed
FROM n LEFT JOIN d USING (request_id) GROUP BY n.session_id, visit"""
