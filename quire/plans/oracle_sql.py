"""Reference SQL for DuckDB stating what the jobs return, used to check them.

Each constant is a standalone query over views named after the input tables
(``article_lines``, ``shards``, ``articles``, ``passengers``, ``voyages``,
``documents``).  The token rule is written the plain way: split on the
separators, keep whole-piece matches.  DuckDB lower-cases ``İ`` to ``i`` while
the full case mapping gives ``i`` plus a combining dot, so the SQL spells that
mapping out before lower-casing.
"""

from __future__ import annotations

_WORD = "[a-z-]{6,24}"
_STRICT = "[a-z-]{6,24}|[0-9.]{4,16}|-[0-9.]{3,15}"
_SIGN_EXTRA = "[a-z-]{6,24}|-?[0-9.]{4,16}"


def _prelude(valid: str = _STRICT) -> str:
    return f"""
WITH corpus AS (
  SELECT * FROM article_lines
  QUALIFY row_number() OVER (PARTITION BY path, line_no
                             ORDER BY loaded_at DESC, line DESC NULLS LAST, doc_id DESC NULLS LAST,
                                      shard DESC NULLS LAST) = 1),
line_tokens AS (
  SELECT c.*, list_filter(
      regexp_split_to_array(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[^a-z0-9.-]+'),
      lambda t: regexp_full_match(t, '{valid}')) AS a
  FROM corpus c),
tokens AS (
  SELECT path, line_no, shard, doc_id, unnest(a) AS token, unnest(generate_series(0, len(a) - 1)) AS pos
  FROM line_tokens),
typed AS (
  SELECT *, CASE WHEN regexp_matches(token, '[0-9.]') THEN 'NUMBER' ELSE 'WORD' END AS kind FROM tokens),
pairs AS (
  SELECT path, line_no, shard, d AS distance,
         unnest(generate_series(0, len(a) - 1 - d)) AS pos,
         unnest(a[1:len(a) - d]) AS first_token, unnest(a[d + 1:]) AS second_token
  FROM line_tokens, range(1, 3) AS g(d) WHERE len(a) > d),
typed_pairs AS (
  SELECT *, CASE WHEN regexp_matches(first_token, '[0-9.]') THEN 'NUMBER' ELSE 'WORD' END AS first_kind,
            CASE WHEN regexp_matches(second_token, '[0-9.]') THEN 'NUMBER' ELSE 'WORD' END AS second_kind
  FROM pairs),
word_counts AS (SELECT token, count(*) AS n FROM typed WHERE kind = 'WORD' GROUP BY token),
pww AS (SELECT first_token || ':' || second_token AS term, count(*) AS n FROM typed_pairs
        WHERE first_kind = 'WORD' AND second_kind = 'WORD' GROUP BY 1),
pnw AS (SELECT first_token || ':' || second_token AS term, count(*) AS n FROM typed_pairs
        WHERE first_kind = 'NUMBER' AND second_kind = 'WORD' GROUP BY 1),
report AS (
  SELECT 'TASK1' AS task, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS rnk, token AS term, n
    FROM word_counts WHERE n = 1000
  UNION ALL
  SELECT 'TASK2', CAST(row_number() OVER (ORDER BY term) AS INTEGER), term, n FROM pww WHERE n = 1000
  UNION ALL
  SELECT 'TASK3', CAST(rnk AS INTEGER), token, n FROM (
    SELECT token, n, row_number() OVER (ORDER BY n DESC, token) AS rnk FROM word_counts) WHERE rnk <= 100
  UNION ALL
  SELECT 'TASK4', CAST(rnk AS INTEGER), term, n FROM (
    SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS rnk FROM pnw) WHERE rnk <= 100)
"""


PRELUDE = _prelude()

CORPUS_LINES_SQL = PRELUDE + "SELECT path, line_no, line, shard, doc_id, loaded_at FROM corpus"

CORPUS_LINE_TOTALS_SQL = PRELUDE + "SELECT count(*) AS total_lines FROM corpus"

CORPUS_TOKEN_TOTALS_SQL = PRELUDE + """
SELECT count(*) FILTER (WHERE kind = 'WORD') AS valid_word_tokens,
       count(*) FILTER (WHERE kind = 'NUMBER') AS valid_number_tokens FROM typed"""

LINE_PREVIEW_SQL = PRELUDE + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY path, line_no) AS INTEGER) AS rnk, path, line_no, line
               FROM corpus) WHERE rnk <= 10"""

SPLIT_DOCUMENT_LINES_SQL = r"""
WITH parts AS (
  SELECT doc_id, regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS a
  FROM documents WHERE text IS NOT NULL AND length(text) > 0)
SELECT doc_id, CAST(unnest(generate_series(1, len(a))) AS INTEGER) AS line_no, unnest(a) AS line FROM parts"""

TYPED_TOKENS_SQL = PRELUDE + "SELECT path, line_no, CAST(pos AS INTEGER) AS pos, token, kind FROM typed"

TYPED_TOKEN_PREVIEW_SQL = PRELUDE + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY path, line_no, pos) AS INTEGER) AS rnk, token, kind
               FROM typed) WHERE rnk <= 20"""

TOKEN_COUNTS_SQL = PRELUDE + "SELECT token, count(*) AS n FROM typed GROUP BY token"

WORD_COUNTS_SQL = PRELUDE + "SELECT token, n FROM word_counts"

TOKEN_COUNTS_BY_SHARD_SQL = PRELUDE + "SELECT shard, token, kind, count(*) AS n FROM typed GROUP BY ALL"

FORWARD_PAIRS_SQL = PRELUDE + """
SELECT path, line_no, CAST(pos AS INTEGER) AS pos, CAST(distance AS INTEGER) AS distance,
       first_token, first_kind, second_token, second_kind FROM typed_pairs"""

ADJACENT_PAIR_COUNTS_SQL = PRELUDE + """
SELECT first_token || ':' || second_token AS term, count(*) AS n FROM pairs WHERE distance = 1 GROUP BY 1"""

WORD_PAIR_COUNTS_SQL = PRELUDE + "SELECT term, n FROM pww"

NUMBER_WORD_PAIR_COUNTS_SQL = PRELUDE + "SELECT term, n FROM pnw"

PAIR_DISTANCE_PROFILE_SQL = PRELUDE + """,
kept AS (SELECT CASE WHEN first_kind = 'WORD' THEN 'PWW' ELSE 'PNW' END AS family,
                first_token, second_token, distance FROM typed_pairs WHERE second_kind = 'WORD'),
per_pair AS (SELECT *, min(distance) OVER (PARTITION BY family, first_token, second_token) AS nearest
             FROM (SELECT family, first_token, second_token, distance, count(*) AS n FROM kept GROUP BY ALL)),
families AS (SELECT DISTINCT family FROM kept),
grid AS (SELECT family, CAST(d AS INTEGER) AS distance FROM families, range(1, 3) AS g(d))
SELECT g.family, g.distance, coalesce(sum(p.n), 0) AS pairs, count(p.n) AS distinct_pairs,
       count(*) FILTER (WHERE p.nearest = p.distance) AS new_pairs
FROM grid g LEFT JOIN per_pair p ON p.family = g.family AND p.distance = g.distance
GROUP BY ALL"""

TERM_COUNTS_SQL = PRELUDE + """
SELECT 'W' AS family, token AS term, n FROM word_counts
UNION ALL SELECT 'PWW', term, n FROM pww
UNION ALL SELECT 'PNW', term, n FROM pnw"""

WORDS_WITH_TARGET_COUNT_SQL = PRELUDE + """
SELECT CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS rnk, token, n FROM word_counts WHERE n = 1000"""

WORD_PAIRS_WITH_TARGET_COUNT_SQL = PRELUDE + """
SELECT CAST(row_number() OVER (ORDER BY term) AS INTEGER) AS rnk, term, n FROM pww WHERE n = 1000"""

TOP_WORDS_SQL = PRELUDE + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rnk, token, n
               FROM word_counts) WHERE rnk <= 100"""

TOP_NUMBER_WORD_PAIRS_SQL = PRELUDE + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rnk, term, n
               FROM pnw) WHERE rnk <= 100"""

FREQUENCY_REPORT_SQL = PRELUDE + "SELECT task, rnk, term, n FROM report"

FREQUENCY_REPORT_SIGN_EXTRA_SQL = _prelude(_SIGN_EXTRA) + "SELECT task, rnk, term, n FROM report"

REPORT_TASK_COUNTS_SQL = PRELUDE + """
SELECT count(*) FILTER (WHERE task = 'TASK1') AS task1, count(*) FILTER (WHERE task = 'TASK2') AS task2,
       count(*) FILTER (WHERE task = 'TASK3') AS task3, count(*) FILTER (WHERE task = 'TASK4') AS task4,
       count(*) AS total_lines FROM report"""

FREQUENCY_REPORT_PER_SHARD_SQL = PRELUDE + """,
swc AS (SELECT shard, token, count(*) AS n FROM typed WHERE kind = 'WORD' GROUP BY ALL),
spww AS (SELECT shard, first_token || ':' || second_token AS term, count(*) AS n FROM typed_pairs
         WHERE first_kind = 'WORD' AND second_kind = 'WORD' GROUP BY ALL),
spnw AS (SELECT shard, first_token || ':' || second_token AS term, count(*) AS n FROM typed_pairs
         WHERE first_kind = 'NUMBER' AND second_kind = 'WORD' GROUP BY ALL)
SELECT shard, 'TASK1' AS task, CAST(row_number() OVER (PARTITION BY shard ORDER BY token) AS INTEGER) AS rnk,
       token AS term, n FROM swc WHERE n = 1000
UNION ALL
SELECT shard, 'TASK2', CAST(row_number() OVER (PARTITION BY shard ORDER BY term) AS INTEGER), term, n
  FROM spww WHERE n = 1000
UNION ALL
SELECT shard, 'TASK3', CAST(rnk AS INTEGER), token, n FROM (
  SELECT shard, token, n, row_number() OVER (PARTITION BY shard ORDER BY n DESC, token) AS rnk FROM swc)
  WHERE rnk <= 100
UNION ALL
SELECT shard, 'TASK4', CAST(rnk AS INTEGER), term, n FROM (
  SELECT shard, term, n, row_number() OVER (PARTITION BY shard ORDER BY n DESC, term) AS rnk FROM spnw)
  WHERE rnk <= 100"""

_NEIGHBOURS = PRELUDE + """,
nb AS (
  SELECT first_token AS token, second_token AS neighbor FROM pairs WHERE distance = 1
  UNION ALL SELECT second_token, first_token FROM pairs WHERE distance = 1),
long_form AS (SELECT token, neighbor, count(*) AS n FROM nb GROUP BY ALL)
"""

STRIPES_LONG_FORM_SQL = _NEIGHBOURS + "SELECT token, neighbor, n FROM long_form"

STRIPE_TOP_NEIGHBORS_SQL = _NEIGHBOURS + """
SELECT * FROM (SELECT token,
                      CAST(row_number() OVER (PARTITION BY token ORDER BY n DESC, neighbor) AS INTEGER) AS rnk,
                      neighbor, n FROM long_form) WHERE rnk <= 10"""

PAIR_RELATIVE_FREQUENCY_SQL = PRELUDE + """,
wp AS (SELECT first_token, second_token, count(*) AS n FROM typed_pairs
       WHERE first_kind = 'WORD' AND second_kind = 'WORD' GROUP BY ALL)
SELECT first_token, second_token, n, n / sum(n) OVER (PARTITION BY first_token) AS rel_freq FROM wp"""

WORD_PAIR_PMI_SQL = PRELUDE + """,
wp AS (SELECT first_token, second_token, count(*) AS n FROM typed_pairs
       WHERE first_kind = 'WORD' AND second_kind = 'WORD' GROUP BY ALL),
tot AS (SELECT (SELECT CAST(sum(n) AS DOUBLE) FROM wp) AS m, (SELECT CAST(sum(n) AS DOUBLE) FROM word_counts) AS w)
SELECT wp.first_token, wp.second_token, wp.n,
       ln((wp.n / tot.m) / ((a.n / tot.w) * (b.n / tot.w))) AS pmi
FROM wp, tot, word_counts a, word_counts b
WHERE wp.n >= 5 AND a.token = wp.first_token AND b.token = wp.second_token"""

_STEPS = PRELUDE + """,
stepped AS (SELECT c.*, s.step FROM corpus c JOIN shards s USING (shard) WHERE s.step IS NOT NULL),
steps AS (SELECT DISTINCT step FROM stepped),
cum_lines AS (SELECT st.step AS at_step, l.* FROM steps st JOIN stepped l ON l.step <= st.step),
cum_tokens AS (
  SELECT at_step, token, CASE WHEN regexp_matches(token, '[0-9.]') THEN 'NUMBER' ELSE 'WORD' END AS kind
  FROM (SELECT at_step, unnest(list_filter(
      regexp_split_to_array(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[^a-z0-9.-]+'),
      lambda t: regexp_full_match(t, '""" + _STRICT + """'))) AS token FROM cum_lines)),
cum_words AS (SELECT at_step AS step, token, count(*) AS n FROM cum_tokens WHERE kind = 'WORD' GROUP BY ALL)
"""

_GROWTH = _STEPS + """,
cum_arrays AS (
  SELECT at_step, list_filter(
      regexp_split_to_array(lower(replace(coalesce(line, ''), 'İ', 'i' || chr(775))), '[^a-z0-9.-]+'),
      lambda t: regexp_full_match(t, '""" + _STRICT + """')) AS a FROM cum_lines),
cum_pairs AS (
  SELECT at_step, unnest(a[1:len(a) - d]) AS f, unnest(a[d + 1:]) AS s
  FROM cum_arrays, range(1, 3) AS g(d) WHERE len(a) > d),
cum_pww AS (SELECT at_step AS step, f || ':' || s AS term, count(*) AS n FROM cum_pairs
            WHERE NOT regexp_matches(f, '[0-9.]') AND NOT regexp_matches(s, '[0-9.]') GROUP BY ALL),
cum_pnw AS (SELECT at_step AS step, f || ':' || s AS term, count(*) AS n FROM cum_pairs
            WHERE regexp_matches(f, '[0-9.]') AND NOT regexp_matches(s, '[0-9.]') GROUP BY ALL),
growth AS (
  SELECT step, 'TASK1' AS task, CAST(row_number() OVER (PARTITION BY step ORDER BY token) AS INTEGER) AS rnk,
         token AS term, n FROM cum_words WHERE n = 1000
  UNION ALL
  SELECT step, 'TASK2', CAST(row_number() OVER (PARTITION BY step ORDER BY term) AS INTEGER), term, n
    FROM cum_pww WHERE n = 1000
  UNION ALL
  SELECT step, 'TASK3', CAST(rnk AS INTEGER), token, n FROM (
    SELECT step, token, n, row_number() OVER (PARTITION BY step ORDER BY n DESC, token) AS rnk FROM cum_words)
    WHERE rnk <= 100
  UNION ALL
  SELECT step, 'TASK4', CAST(rnk AS INTEGER), term, n FROM (
    SELECT step, term, n, row_number() OVER (PARTITION BY step ORDER BY n DESC, term) AS rnk FROM cum_pnw)
    WHERE rnk <= 100)
"""

CORPUS_GROWTH_REPORT_SQL = _GROWTH + "SELECT CAST(step AS INTEGER) AS step, task, rnk, term, n FROM growth"

GROWTH_SUMMARY_SQL = _GROWTH + """,
labels AS (SELECT s1.step, string_agg(s2.shard, '_' ORDER BY s2.step) AS label
           FROM shards s1 JOIN shards s2 ON s2.step <= s1.step GROUP BY s1.step),
files AS (SELECT at_step AS step, count(DISTINCT path) AS files FROM cum_lines GROUP BY 1),
tasks AS (SELECT step, count(*) FILTER (WHERE task = 'TASK1') AS task1, count(*) FILTER (WHERE task = 'TASK2') AS task2,
                 count(*) FILTER (WHERE task = 'TASK3') AS task3, count(*) FILTER (WHERE task = 'TASK4') AS task4
          FROM growth GROUP BY step)
SELECT CAST(st.step AS INTEGER) AS step, l.label, f.files,
       coalesce(t.task1, 0) AS task1, coalesce(t.task2, 0) AS task2,
       coalesce(t.task3, 0) AS task3, coalesce(t.task4, 0) AS task4,
       coalesce(t.task1, 0) + coalesce(t.task2, 0) + coalesce(t.task3, 0) + coalesce(t.task4, 0) AS total_lines
FROM steps st JOIN labels l USING (step) JOIN files f USING (step) LEFT JOIN tasks t USING (step)"""

REPORT_STABILITY_SQL = _GROWTH + """,
ordered AS (SELECT step, lag(step) OVER (ORDER BY step) AS prev FROM steps),
grid AS (SELECT step, unnest(['TASK1', 'TASK2', 'TASK3', 'TASK4']) AS task FROM steps),
matched AS (
  SELECT coalesce(c.step, p.next_step) AS step, coalesce(c.task, p.task) AS task, c.n, p.n AS pn
  FROM (SELECT step, task, term, n FROM growth) c
  FULL JOIN (SELECT o.step AS next_step, g.task, g.term, g.n FROM growth g JOIN ordered o ON o.prev = g.step) p
    ON c.step = p.next_step AND c.task = p.task AND c.term = p.term),
changes AS (
  SELECT step, task, count(n) AS report_rows, count(*) FILTER (WHERE n = pn) AS unchanged,
         count(*) FILTER (WHERE n <> pn) AS recounted,
         count(*) FILTER (WHERE n IS NOT NULL AND pn IS NULL) AS entered,
         count(*) FILTER (WHERE n IS NULL AND pn IS NOT NULL) AS "left"
  FROM matched GROUP BY ALL)
SELECT CAST(g.step AS INTEGER) AS step, g.task, coalesce(report_rows, 0) AS report_rows,
       coalesce(unchanged, 0) AS unchanged, coalesce(recounted, 0) AS recounted,
       coalesce(entered, 0) AS entered, coalesce("left", 0) AS "left"
FROM grid g LEFT JOIN changes c USING (step, task)"""

VOCABULARY_GROWTH_SQL = _STEPS + """,
per AS (SELECT at_step AS step, count(*) FILTER (WHERE kind = 'WORD') AS word_tokens,
               count(*) FILTER (WHERE kind = 'NUMBER') AS number_tokens,
               count(DISTINCT token) FILTER (WHERE kind = 'WORD') AS distinct_words,
               count(DISTINCT token) FILTER (WHERE kind = 'NUMBER') AS distinct_numbers
        FROM cum_tokens GROUP BY 1),
firsts AS (SELECT t.token, min(l.step) AS step FROM stepped l, LATERAL (
             SELECT unnest(list_filter(
               regexp_split_to_array(lower(replace(coalesce(l.line, ''), 'İ', 'i' || chr(775))), '[^a-z0-9.-]+'),
               lambda t: regexp_full_match(t, '""" + _STRICT + """'))) AS token) t
           WHERE NOT regexp_matches(t.token, '[0-9.]') GROUP BY t.token),
new AS (SELECT step, count(*) AS new_words FROM firsts GROUP BY step)
SELECT CAST(st.step AS INTEGER) AS step, coalesce(p.word_tokens, 0) AS word_tokens,
       coalesce(p.number_tokens, 0) AS number_tokens, coalesce(p.distinct_words, 0) AS distinct_words,
       coalesce(p.distinct_numbers, 0) AS distinct_numbers, coalesce(n.new_words, 0) AS new_words
FROM steps st LEFT JOIN per p USING (step) LEFT JOIN new n USING (step)"""

SHARD_VOCABULARY_OVERLAP_SQL = _STEPS + """,
own AS (SELECT DISTINCT l.step, t.token FROM stepped l, LATERAL (
          SELECT unnest(list_filter(
            regexp_split_to_array(lower(replace(coalesce(l.line, ''), 'İ', 'i' || chr(775))), '[^a-z0-9.-]+'),
            lambda t: regexp_full_match(t, '""" + _STRICT + """'))) AS token) t
        WHERE NOT regexp_matches(t.token, '[0-9.]')),
firsts AS (SELECT token, min(step) AS first_step FROM own GROUP BY token),
per AS (SELECT o.step, count(*) AS d, count(*) FILTER (WHERE f.first_step < o.step) AS seen
        FROM own o JOIN firsts f USING (token) GROUP BY o.step),
shard_of AS (SELECT DISTINCT step, shard FROM stepped)
SELECT CAST(s.step AS INTEGER) AS step, s.shard, coalesce(p.d, 0) AS distinct_words,
       coalesce(p.seen, 0) AS seen_before, coalesce(p.d, 0) - coalesce(p.seen, 0) AS new_words,
       CASE WHEN coalesce(p.d, 0) > 0 THEN p.seen / p.d END AS seen_share
FROM shard_of s LEFT JOIN per p USING (step)"""

TARGET_MATCH_CHURN_SQL = _STEPS + """,
ordered AS (SELECT step, lag(step) OVER (ORDER BY step) AS prev FROM steps),
hit AS (SELECT step, token, n FROM cum_words WHERE n = 1000)
SELECT CAST(o.step AS INTEGER) AS step, h.token, 'entered' AS change, h.n
FROM ordered o JOIN hit h ON h.step = o.step
WHERE NOT EXISTS (SELECT 1 FROM hit p WHERE p.step = o.prev AND p.token = h.token)
UNION ALL
SELECT CAST(o.step AS INTEGER), p.token, 'left', coalesce(c.n, 0)
FROM ordered o JOIN hit p ON p.step = o.prev
LEFT JOIN cum_words c ON c.step = o.step AND c.token = p.token
WHERE NOT EXISTS (SELECT 1 FROM hit h WHERE h.step = o.step AND h.token = p.token)"""

TOP_WORD_RANK_CHANGES_SQL = _STEPS + """,
ordered AS (SELECT step, lag(step) OVER (ORDER BY step) AS prev FROM steps),
top AS (SELECT * FROM (SELECT step, token, n, row_number() OVER (PARTITION BY step ORDER BY n DESC, token) AS rnk
                       FROM cum_words) WHERE rnk <= 100)
SELECT CAST(t.step AS INTEGER) AS step, t.token, CAST(t.rnk AS INTEGER) AS rnk, t.n,
       CAST(p.rnk AS INTEGER) AS prev_rnk
FROM top t JOIN ordered o ON o.step = t.step LEFT JOIN top p ON p.step = o.prev AND p.token = t.token"""

LATE_FILE_REPORT_SQL = """
WITH first AS (SELECT path, shard, min(loaded_at) AS first_loaded_at FROM article_lines GROUP BY ALL)
SELECT f.path, f.shard, s.released_at, f.first_loaded_at,
       CAST(floor((epoch_us(f.first_loaded_at) - epoch_us(s.released_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM first f JOIN shards s USING (shard)
WHERE s.released_at IS NOT NULL AND epoch_us(f.first_loaded_at) - epoch_us(s.released_at) > 86400000000"""

REDELIVERED_FILES_SQL = """
WITH per AS (SELECT path, count(DISTINCT loaded_at) AS landings, count(*) AS rows,
                    count(DISTINCT line_no) AS distinct_lines, min(loaded_at) AS first_loaded_at,
                    max(loaded_at) AS last_loaded_at FROM article_lines GROUP BY path),
rep AS (SELECT DISTINCT path FROM article_lines GROUP BY path, line_no, loaded_at HAVING count(*) > 1)
SELECT * FROM per WHERE landings >= 2 OR path IN (SELECT path FROM rep)"""

ORPHAN_LINE_CHECK_SQL = PRELUDE + """,
l AS (SELECT doc_id, count(*) AS n FROM corpus WHERE doc_id IS NOT NULL GROUP BY doc_id),
a AS (SELECT doc_id, count(*) AS n FROM articles GROUP BY doc_id)
SELECT doc_id, 'lines_only' AS side, n AS rows FROM l WHERE doc_id NOT IN (SELECT doc_id FROM a)
UNION ALL
SELECT doc_id, 'article_only', n FROM a WHERE doc_id NOT IN (SELECT doc_id FROM l)"""

LATEST_ARTICLE_REVISIONS_SQL = """
SELECT DISTINCT doc_id, revision_id, title, url, shard, path, extracted_at FROM articles
QUALIFY revision_id = max(revision_id) OVER (PARTITION BY doc_id)"""

_TITLES = """,
titles AS (SELECT DISTINCT doc_id, title FROM articles
           QUALIFY revision_id = max(revision_id) OVER (PARTITION BY doc_id))
"""

ARTICLE_TOKEN_TOTALS_SQL = PRELUDE + _TITLES + """,
l AS (SELECT doc_id, count(*) AS lines FROM corpus WHERE doc_id IS NOT NULL GROUP BY doc_id),
t AS (SELECT doc_id, count(*) FILTER (WHERE kind = 'WORD') AS word_tokens,
             count(*) FILTER (WHERE kind = 'NUMBER') AS number_tokens FROM typed GROUP BY doc_id)
SELECT l.doc_id, l.lines, coalesce(t.word_tokens, 0) AS word_tokens, coalesce(t.number_tokens, 0) AS number_tokens,
       titles.title
FROM l LEFT JOIN t USING (doc_id) LEFT JOIN titles USING (doc_id)"""

TOP_WORDS_PER_ARTICLE_SQL = PRELUDE + _TITLES + """,
c AS (SELECT doc_id, token, count(*) AS n FROM typed WHERE kind = 'WORD' AND doc_id IS NOT NULL GROUP BY ALL),
r AS (SELECT * FROM (SELECT doc_id, token, n,
                            row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, token) AS rnk FROM c)
      WHERE rnk <= 10)
SELECT r.doc_id, titles.title, CAST(r.rnk AS INTEGER) AS rnk, r.token, r.n FROM r LEFT JOIN titles USING (doc_id)"""

DOC_HEADERS_FROM_LINES_SQL = PRELUDE + r""",
h AS (SELECT path, line_no, regexp_replace(line, '\r$', '') AS h FROM corpus),
m AS (SELECT path, line_no, regexp_extract(h, '^<doc .*?\bid="([^"]*)".*?\burl="([^"]*)".*?\btitle="(.*)">',
                                            ['i', 'u', 't']) AS x
      FROM h WHERE h LIKE '%>' AND regexp_matches(h, '^<doc .*?\bid="([^"]*)".*?\burl="([^"]*)".*?\btitle="(.*)">'))
SELECT path, line_no, TRY_CAST(x.i AS BIGINT) AS doc_id, x.u AS url, x.t AS title FROM m"""

SHARD_SIZES_SQL = PRELUDE + """,
s AS (SELECT shard, count(DISTINCT path) AS files, count(*) AS lines FROM corpus GROUP BY shard),
t AS (SELECT shard, count(*) FILTER (WHERE kind = 'WORD') AS word_tokens,
             count(*) FILTER (WHERE kind = 'NUMBER') AS number_tokens FROM typed GROUP BY shard)
SELECT s.shard, s.files, s.lines, coalesce(t.word_tokens, 0) AS word_tokens,
       coalesce(t.number_tokens, 0) AS number_tokens FROM s LEFT JOIN t USING (shard)"""

_PASSENGERS = """
WITH p AS (SELECT DISTINCT * FROM passengers
           QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY passenger_id))
"""

LATEST_PASSENGER_RECORDS_SQL = _PASSENGERS + "SELECT * FROM p"

PASSENGER_PREVIEW_SQL = _PASSENGERS + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY passenger_id) AS INTEGER) AS rnk, passenger_id, name, age,
                      fare, survived FROM p) WHERE rnk <= 20"""

MEDIAN_AGE_SQL = _PASSENGERS + """
SELECT median(CASE WHEN age IS NULL OR isnan(age) THEN 23.0 ELSE age END) AS median_age FROM p"""

MEDIAN_AGE_BY_VOYAGE_SQL = _PASSENGERS + """
SELECT voyage_id, median(CASE WHEN age IS NULL OR isnan(age) THEN 23.0 ELSE age END) AS median_age,
       count(*) AS passengers FROM p GROUP BY voyage_id"""

ABOVE_MEDIAN_PASSENGERS_SQL = _PASSENGERS + """,
m AS (SELECT median(CASE WHEN age IS NULL OR isnan(age) THEN 23.0 ELSE age END) AS m FROM p)
SELECT passenger_id, name, fare FROM p, m WHERE coalesce(age, 23.0) > m.m"""

OLDER_THAN_VOYAGE_MEDIAN_SQL = _PASSENGERS + """,
m AS (SELECT voyage_id, median(CASE WHEN age IS NULL OR isnan(age) THEN 23.0 ELSE age END) AS voyage_median
      FROM p GROUP BY voyage_id)
SELECT passenger_id, voyage_id, name, age, voyage_median FROM p JOIN m USING (voyage_id)
WHERE coalesce(age, 23.0) > voyage_median"""

FARE_BY_SURVIVAL_SQL = _PASSENGERS + """
SELECT survived, avg(CASE WHEN isnan(fare) THEN NULL ELSE fare END) AS average_fare FROM p GROUP BY survived"""

FARE_BY_SURVIVAL_AND_CLASS_SQL = _PASSENGERS + """
SELECT survived, pclass, count(*) AS passengers,
       avg(CASE WHEN isnan(fare) THEN NULL ELSE fare END) AS average_fare FROM p GROUP BY ALL"""

SURVIVAL_RATE_BY_CLASS_AND_SEX_SQL = _PASSENGERS + """,
q AS (SELECT pclass, CASE lower(trim(sex)) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE lower(trim(sex)) END
             AS sex, survived FROM p)
SELECT pclass, sex, count(*) AS passengers, count(*) FILTER (WHERE survived = 1) AS survivors,
       count(*) FILTER (WHERE survived = 1) / count(*) AS survival_rate FROM q GROUP BY ALL"""

VOYAGE_FARE_SUMMARY_SQL = _PASSENGERS + """,
a AS (SELECT voyage_id, count(*) AS n, avg(CASE WHEN isnan(fare) THEN NULL ELSE fare END) AS average_fare,
             count(*) FILTER (WHERE survived = 1) AS s FROM p GROUP BY voyage_id)
SELECT v.voyage_id, v.ship, v.route, coalesce(a.n, 0) AS passengers, a.average_fare, a.s / a.n AS survival_rate
FROM voyages v LEFT JOIN a USING (voyage_id)"""

FARE_DIFFERENCE_TEST_SQL = _PASSENGERS + """,
f AS (SELECT survived, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM p),
g AS (SELECT count(fare) FILTER (WHERE survived = 1) AS n1, count(fare) FILTER (WHERE survived = 0) AS n0,
             avg(fare) FILTER (WHERE survived = 1) AS mean1, avg(fare) FILTER (WHERE survived = 0) AS mean0,
             var_samp(fare) FILTER (WHERE survived = 1) AS s1, var_samp(fare) FILTER (WHERE survived = 0) AS s0
      FROM f)
SELECT n1, n0, mean1, mean0,
       CASE WHEN n1 >= 2 AND n0 >= 2 AND mean0 <> 0 THEN mean1 / mean0 END AS ratio,
       CASE WHEN n1 >= 2 AND n0 >= 2 AND s1 / n1 + s0 / n0 > 0
            THEN (mean1 - mean0) / sqrt(s1 / n1 + s0 / n0) END AS t,
       CASE WHEN n1 >= 2 AND n0 >= 2 AND (s1 / n1) ^ 2 / (n1 - 1) + (s0 / n0) ^ 2 / (n0 - 1) > 0
            THEN (s1 / n1 + s0 / n0) ^ 2 / ((s1 / n1) ^ 2 / (n1 - 1) + (s0 / n0) ^ 2 / (n0 - 1)) END AS df
FROM g"""

INCREMENTAL_TOKEN_COUNT_MERGE_SQL = PRELUDE + """,
stepped_tokens AS (SELECT t.token, t.kind, s.step FROM typed t JOIN shards s USING (shard) WHERE s.step IS NOT NULL)
SELECT token, kind, count(*) AS n, CAST(min(step) AS INTEGER) AS first_step FROM stepped_tokens GROUP BY ALL"""

DIALECT_TASK_COUNT_COMPARISON_SQL = """
WITH strict_report AS (""" + PRELUDE + """ SELECT task, rnk, term, n FROM report),
extra_report AS (""" + _prelude(_SIGN_EXTRA) + """ SELECT task, rnk, term, n FROM report),
tasks AS (SELECT unnest(['TASK1', 'TASK2', 'TASK3', 'TASK4']) AS task),
a AS (SELECT task, count(*) AS c FROM strict_report GROUP BY task),
b AS (SELECT task, count(*) AS c FROM extra_report GROUP BY task),
only_one AS (
  SELECT task FROM ((SELECT * FROM strict_report EXCEPT SELECT * FROM extra_report)
                    UNION ALL (SELECT * FROM extra_report EXCEPT SELECT * FROM strict_report)))
SELECT t.task, coalesce(a.c, 0) AS strict_rows, coalesce(b.c, 0) AS sign_extra_rows,
       t.task NOT IN (SELECT task FROM only_one) AS same_rows
FROM tasks t LEFT JOIN a USING (task) LEFT JOIN b USING (task)"""

REPORT_TERM_ARTICLES_SQL = PRELUDE + _TITLES + """,
occurrences AS (
  SELECT doc_id, token AS term FROM typed WHERE kind = 'WORD'
  UNION ALL
  SELECT c.doc_id, first_token || ':' || second_token FROM typed_pairs JOIN corpus c USING (path, line_no)
  WHERE second_kind = 'WORD')
SELECT task, rnk, term, doc_id, title, count(*) AS n
FROM report JOIN occurrences USING (term) LEFT JOIN titles USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY ALL"""

TRAVEL_GROUPS_SQL = _PASSENGERS.replace("WITH", "WITH RECURSIVE") + """,
s AS (SELECT *, trim(split_part(name, ',', 1), ' ') AS surname, sib_sp > 0 OR parch > 0 AS related FROM p),
links AS (SELECT a.passenger_id AS a, b.passenger_id AS b FROM s a JOIN s b USING (voyage_id)
          WHERE (a.ticket = b.ticket AND a.ticket <> '') OR (a.surname = b.surname AND a.surname <> '' AND a.related AND b.related)
          UNION SELECT passenger_id, passenger_id FROM s),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS passenger_id, min(b) AS group_id, count(*) AS group_size,
       sum(survived) FILTER (WHERE a <> b) / nullif(count(*) - 1, 0) AS others_survived
FROM reached JOIN p ON p.passenger_id = b GROUP BY a"""
