"""DuckDB SQL stating what some queries return, used to test them.

Each statement reads the tables registered as views under their own
names and returns the query's columns. Only queries whose result plain
SQL states exactly are listed here. Stored times are UTC instants; they are
returned as plain UTC timestamps, the form Spark returns them in.
"""

from __future__ import annotations

STATUS_TOTALS_SQL = """
SELECT (SELECT count(*) FROM jobs) AS total_jobs,
       (SELECT count(*) FROM applications WHERE status = 'applied') AS applied,
       (SELECT count(*) FROM applications WHERE status = 'emailed') AS emailed,
       (SELECT count(*) FROM applications WHERE status = 'failed') AS failed
"""

SOURCE_COUNTS_SQL = """
SELECT source, count(*) AS jobs FROM jobs GROUP BY source ORDER BY jobs DESC, source
"""

UNSENT_JOBS_SQL = """
SELECT id, title, company, relevance_score, CAST(created_at AS TIMESTAMP) AS created_at FROM jobs
WHERE id NOT IN (SELECT job_id FROM applications WHERE status IN ('emailed', 'applied') AND job_id IS NOT NULL)
"""

BUILD_DIGEST_SQL = """
WITH u AS (
  SELECT * FROM jobs
  WHERE id NOT IN (SELECT job_id FROM applications WHERE status IN ('emailed', 'applied') AND job_id IS NOT NULL)
  ORDER BY relevance_score DESC NULLS LAST, id DESC LIMIT 150)
SELECT CAST(row_number() OVER (ORDER BY relevance_score DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id AS job_id, title, company, array_to_string(coalesce(skills, []), ', ') AS skills,
       CASE WHEN is_mnc THEN 'Yes' ELSE 'No' END AS is_mnc,
       CASE WHEN is_product_based THEN 'Yes' ELSE 'No' END AS is_product,
       CASE WHEN len(coalesce(indian_cities, [])) > 0 THEN array_to_string(indian_cities, ', ') ELSE '—' END AS cities,
       apply_link AS link, salary
FROM u
"""

LOOKUP_JOBS_SQL = """
SELECT a.job_id, j.id IS NOT NULL AS found, j.apply_link, j.title, j.company
FROM (SELECT DISTINCT job_id FROM applications) a LEFT JOIN jobs j ON j.id = a.job_id
"""

DIGEST_PER_RUN_SQL = """
SELECT a.run_id, count(*) AS events, count(DISTINCT a.job_id) AS jobs, CAST(min(a.attempted_at) AS TIMESTAMP) AS first_at,
       CAST(max(a.attempted_at) AS TIMESTAMP) AS last_at, max(r.email_count) AS logged_email_count
FROM applications a LEFT JOIN run_log r ON r.id = a.run_id
WHERE a.status = 'emailed' AND a.run_id IS NOT NULL
GROUP BY a.run_id
"""

DEDUPE_LEDGER_SQL = """
SELECT min(id) AS id, job_id, portal, status, details, CAST(attempted_at AS TIMESTAMP) AS attempted_at, run_id
FROM applications GROUP BY job_id, portal, status, details, applications.attempted_at, run_id
"""

CLASSIFY_PORTALS_SQL = """
WITH h AS (SELECT id, coalesce(regexp_extract(lower(trim(apply_link)), '^.*?://([^/?#]*)', 1), '') AS host FROM jobs)
SELECT id, host,
  CASE WHEN contains(host, 'linkedin.com') THEN 'linkedin'
       WHEN contains(host, 'naukri.com') THEN 'naukri'
       WHEN contains(host, 'indeed.com') OR contains(host, 'indeed.co.in') OR contains(host, 'indeed.co.uk')
            OR contains(host, 'indeed.ae') THEN 'indeed'
       ELSE 'generic' END AS portal
FROM h
"""

CITY_DEMAND_SQL = """
WITH c AS (SELECT DISTINCT id, is_mnc, is_product_based, unnest(indian_cities) AS city FROM jobs)
SELECT city, count(*) AS jobs, avg(CASE WHEN is_mnc THEN 1.0 ELSE 0.0 END) AS mnc_share,
       avg(CASE WHEN is_product_based THEN 1.0 ELSE 0.0 END) AS product_share
FROM c WHERE city IS NOT NULL GROUP BY city
"""

KEEP_FIRST_SQL = """
WITH f AS (
  SELECT seq, sha256(
    regexp_replace(regexp_replace(lower(coalesce(title, '')), '[\\s\\p{Z}\\x0b\\x1c-\\x1f\\x{85}]+', ' ', 'g'), '^ | $', '', 'g')
    || '|' ||
    regexp_replace(regexp_replace(lower(coalesce(company, '')), '[\\s\\p{Z}\\x0b\\x1c-\\x1f\\x{85}]+', ' ', 'g'), '^ | $', '', 'g')
    || '|' ||
    regexp_replace(regexp_replace(lower(coalesce(apply_link, '')), '[\\s\\p{Z}\\x0b\\x1c-\\x1f\\x{85}]+', ' ', 'g'), '^ | $', '', 'g')
  ) AS fingerprint FROM postings)
SELECT fingerprint, min(seq) AS seq, count(*) AS copies FROM f GROUP BY fingerprint
"""

RELANDED_PAYLOADS_SQL = """
SELECT payload_id, first_id, feed FROM (
  SELECT payload_id, feed, min(payload_id) OVER (PARTITION BY feed, context, body) AS first_id FROM payloads)
WHERE payload_id <> first_id
"""

APPLY_STATUS_EVENTS_SQL = """
WITH e AS (
  SELECT job_id, status, attempted_at,
         row_number() OVER (PARTITION BY job_id ORDER BY attempted_at DESC, id DESC) AS r
  FROM applications WHERE status IN ('applied', 'failed'))
SELECT j.id, coalesce(e.status, j.status) AS status, CAST(e.attempted_at AS TIMESTAMP) AS last_event_at
FROM jobs j LEFT JOIN e ON e.job_id = j.id AND e.r = 1
"""

PORTAL_FUNNEL_SQL = f"""
WITH cp AS ({CLASSIFY_PORTALS_SQL}),
f AS (
  SELECT cp.portal,
         EXISTS (SELECT 1 FROM applications a WHERE a.job_id = cp.id AND a.status = 'emailed') AS emailed,
         EXISTS (SELECT 1 FROM applications a WHERE a.job_id = cp.id AND a.status = 'applied') AS applied,
         EXISTS (SELECT 1 FROM applications a WHERE a.job_id = cp.id AND a.status = 'failed') AS failed
  FROM cp)
SELECT portal, count(*) AS jobs, count_if(emailed) AS emailed, count_if(applied) AS applied,
       count_if(failed) AS failed, count_if(applied) / count(*) AS applied_rate
FROM f GROUP BY portal
"""

TIME_TO_APPLY_SQL = """
WITH fa AS (SELECT job_id, min(attempted_at) AS t FROM applications WHERE status = 'applied' GROUP BY job_id)
SELECT j.id, CAST(fa.t AS TIMESTAMP) AS first_applied_at,
       (epoch_us(fa.t) - epoch_us(j.created_at)) / 3600000000.0 AS hours,
       EXISTS (SELECT 1 FROM applications a
               WHERE a.job_id = j.id AND a.status = 'emailed' AND a.attempted_at <= fa.t) AS emailed_before
FROM jobs j JOIN fa ON fa.job_id = j.id
"""

# The end of the recorded data, the default instant of 'today' and of ages.
LATEST_TIME_SQL = """
SELECT max(x) FROM (
  SELECT max(created_at) AS x FROM jobs UNION ALL
  SELECT max(attempted_at) FROM applications UNION ALL
  SELECT max(started_at) FROM run_log)
"""

PERIOD_COUNTS_SQL = f"""
WITH d AS (SELECT CAST(({LATEST_TIME_SQL}) AS DATE) AS d)
SELECT count_if(CAST(created_at AS DATE) = (SELECT d FROM d)) AS today,
       count_if(CAST(created_at AS DATE) = (SELECT d FROM d) - 1) AS yesterday,
       count_if(CAST(created_at AS DATE) < (SELECT d FROM d) - 1) AS older
FROM jobs
"""

BACKLOG_AGE_SQL = f"""
WITH t AS (SELECT ({LATEST_TIME_SQL}) AS as_of),
u AS (
  SELECT relevance_score, created_at FROM jobs
  WHERE id NOT IN (SELECT job_id FROM applications WHERE status IN ('emailed', 'applied') AND job_id IS NOT NULL)),
a AS (
  SELECT relevance_score, created_at > (SELECT as_of FROM t) AS future,
         trunc((epoch_us((SELECT as_of FROM t)) - epoch_us(created_at)) / 86400000000.0) AS age_days
  FROM u)
SELECT CASE WHEN future THEN 'future' WHEN age_days <= 1 THEN '0-1' WHEN age_days <= 7 THEN '2-7'
            WHEN age_days <= 30 THEN '8-30' ELSE '31+' END AS bucket,
       count(*) AS jobs, avg(relevance_score) AS avg_score
FROM a GROUP BY bucket
"""

_NORM = r"regexp_replace(regexp_replace(lower(coalesce({0}, '')), '[\s\p{{Z}}\x0b\x1c-\x1f\x{{85}}]+', ' ', 'g'), '^ | $', '', 'g')"

STALLED_RUNS_SQL = """
WITH r AS (
  SELECT *, lead(id) OVER w AS next_id, lead(started_at) OVER w AS next_started_at FROM run_log
  WINDOW w AS (ORDER BY started_at, id))
SELECT id, CAST(started_at AS TIMESTAMP) AS started_at, next_id, CAST(next_started_at AS TIMESTAMP) AS next_started_at,
       (epoch_us(next_started_at) - epoch_us(started_at)) / 3.6e9 AS hours
FROM r WHERE finished_at IS NULL
"""

FEED_OVERLAP_SQL = f"""
WITH p AS (SELECT source, seq, {_NORM.format("title")} AS t, {_NORM.format("company")} AS c FROM postings),
r AS (SELECT source, t, c, min(seq) AS seq FROM p WHERE t <> '' AND c <> '' GROUP BY ALL)
SELECT a.source, b.source AS other, any_value(n.roles) AS roles, count(*) AS shared,
       count(*) / any_value(n.roles) AS share, count(*) FILTER (a.seq < b.seq) AS earlier
FROM r a JOIN r b ON a.t = b.t AND a.c = b.c AND a.source <> b.source
JOIN (SELECT source, count(*) AS roles FROM r GROUP BY source) n ON n.source = a.source
GROUP BY a.source, b.source
"""

SALARY_BAND_BY_CITY_SQL = """
WITH j AS (
  SELECT DISTINCT id, unnest(indian_cities) AS city, salary LIKE '~%' AS guessed,
    CASE WHEN regexp_matches(lower(title), 'senior|sr\\.|lead|principal|staff|architect|manager') THEN 'senior'
         WHEN regexp_matches(lower(title), 'junior|jr\\.|associate|entry|trainee|intern') THEN 'junior' ELSE 'mid' END AS level,
    CAST(regexp_extract(salary, '₹([0-9]+)-([0-9]+)', 1) AS BIGINT) AS lo,
    CAST(regexp_extract(salary, '₹([0-9]+)-([0-9]+)', 2) AS BIGINT) AS hi
  FROM jobs WHERE regexp_full_match(salary, '₹[0-9]+-[0-9]+ LPA|~₹[0-9]+-[0-9]+ LPA \\(est\\.\\)'))
SELECT city, level, count(*) AS jobs, count(*) FILTER (guessed) AS estimated,
       quantile_disc(lo, 0.25) AS lo_p25, quantile_disc(lo, 0.5) AS lo_p50, quantile_disc(lo, 0.75) AS lo_p75,
       quantile_disc(hi, 0.25) AS hi_p25, quantile_disc(hi, 0.5) AS hi_p50, quantile_disc(hi, 0.75) AS hi_p75
FROM j WHERE city IS NOT NULL GROUP BY city, level
"""

DISCOVER_BOARDS_SQL = f"""
WITH j AS (
  SELECT {_NORM.format("company")} AS company_key, relevance_score, created_at,
         string_split(regexp_extract(lower(apply_link), '^.*?://([^/?#]*)', 1), '.') AS parts FROM jobs)
SELECT company_key, CASE WHEN list_contains(parts, 'greenhouse') THEN 'greenhouse' ELSE 'lever' END AS format,
       count(*) AS jobs, avg(relevance_score) AS avg_score, CAST(max(created_at) AS TIMESTAMP) AS newest_at
FROM j WHERE list_has_any(parts, ['greenhouse', 'lever']) AND company_key NOT IN ('', 'see listing')
  AND company_key NOT IN (SELECT {_NORM.format("company")} FROM boards)
GROUP BY ALL
"""

REFERENCE_SQL = {
    "stalled_runs": STALLED_RUNS_SQL,
    "feed_overlap": FEED_OVERLAP_SQL,
    "salary_band_by_city": SALARY_BAND_BY_CITY_SQL,
    "discover_boards": DISCOVER_BOARDS_SQL,
    "status_totals": STATUS_TOTALS_SQL,
    "source_counts": SOURCE_COUNTS_SQL,
    "unsent_jobs": UNSENT_JOBS_SQL,
    "build_digest": BUILD_DIGEST_SQL,
    "lookup_jobs": LOOKUP_JOBS_SQL,
    "digest_per_run": DIGEST_PER_RUN_SQL,
    "dedupe_ledger": DEDUPE_LEDGER_SQL,
    "classify_portals": CLASSIFY_PORTALS_SQL,
    "city_demand": CITY_DEMAND_SQL,
    "keep_first": KEEP_FIRST_SQL,
    "relanded_payloads": RELANDED_PAYLOADS_SQL,
    "apply_status_events": APPLY_STATUS_EVENTS_SQL,
    "portal_funnel": PORTAL_FUNNEL_SQL,
    "time_to_apply": TIME_TO_APPLY_SQL,
    "period_counts": PERIOD_COUNTS_SQL,
    "backlog_age": BACKLOG_AGE_SQL,
}
