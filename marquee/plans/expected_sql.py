"""SQL statements (DuckDB dialect) that state what several jobs return.

Each statement runs over the tables registered as views under their own
names (``listing_rows``, ``listing_drops``, ``stored_catalog``,
``search_requests``). The tests run a job and its statement over the same
tables and compare the rows, so every rule of a job is written down a second
time, independently of the Spark plan.
"""

from __future__ import annotations

# Unicode White_Space as an RE2 character class.
_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _int_rule(x: str) -> str:
    """Integer rule: optional sign and digits, optional fraction cut off, NULL otherwise."""
    return (
        f"TRY_CAST(CASE WHEN regexp_matches({x}, '^[ \\t\\n\\f\\r\\x{{0B}}]*[+-]?[0-9]+(\\.[0-9]+)?[ \\t\\n\\f\\r\\x{{0B}}]*$') "
        f"THEN regexp_extract({x}, '^[ \\t\\n\\f\\r\\x{{0B}}]*([+-]?[0-9]+)', 1) END AS INTEGER)"
    )


def _decimal_rule(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '^[ \\t\\n\\f\\r\\x{{0B}}]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)[ \\t\\n\\f\\r\\x{{0B}}]*$') "
        f"THEN TRY_CAST(trim({x}) AS DOUBLE) END"
    )


def _clean(x: str) -> str:
    return f"trim(replace({x}, chr(10), ''), ' ')"


def _decode(x: str) -> str:
    """JSON list text to a list of strings; NULL unless it is an array of strings and nulls."""
    return (
        f"CASE WHEN json_valid({x}) AND json_type({x}) = 'ARRAY' AND coalesce(list_bool_and("
        f"list_transform(json_extract({x}, '$[*]'), lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true) "
        f"THEN json_extract_string({x}, '$[*]') END"
    )


def _year(x: str, which: int) -> str:
    single = (
        f"coalesce(nullif(regexp_extract({x}, '\\(([0-9]{{4}})\\)', 1), ''), "
        f"nullif(regexp_extract({x}, '\\(([0-9]{{4}})–\\s*\\)', 1), ''), "
        f"nullif(regexp_extract({x}, '\\(([0-9]{{4}})\\s[^)]*\\)', 1), ''))"
    )
    return f"CAST(coalesce(nullif(regexp_extract({x}, '\\(([0-9]{{4}})–([0-9]{{4}})\\)', {which}), ''), {single}) AS INTEGER)"


def _segment(x: str, labels: str) -> str:
    return f"nullif(regexp_extract({x}, '(?:{labels})([^|]+)', 1), '')"


def _distinct_split(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NOT NULL AND {x} <> '' THEN "
        f"list_filter(string_split({x}, ','), lambda v, i: list_position(string_split({x}, ','), v) = i) END"
    )


def _millions(x: str) -> str:
    bare = f"regexp_replace({x}, '[$M]|{_SPACE}', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({bare}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
        f"THEN CAST(CAST({bare} AS DECIMAL(38, 12)) * 1000000 AS DOUBLE) END"
    )


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


# Ties on the id are broken by the record's content, NULLs first.
_TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in
                  ("movies", "year", "genre", "rating", "one_line", "stars", "votes", "runtime", "gross"))

_DIRECTORS = _segment("s", "Directors:|Director:")
_STARS = _segment("s", "Stars:|Star:")

_VALID_ROWS = f"""
SELECT drop_id, {_int_rule('row_no')} AS id, movies, year, genre, rating, one_line, stars, votes, runtime, gross
FROM listing_rows WHERE {_int_rule('row_no')} IS NOT NULL
"""

_DECODED = f"""
SELECT *, {_decode('stored_catalog.directors')} AS dl, {_decode('stored_catalog.stars')} AS sl FROM stored_catalog
"""

_CREDITS = f"""
SELECT director, rating FROM (SELECT unnest(dl) AS director, rating FROM ({_DECODED}) WHERE rating IS NOT NULL)
WHERE director IS NOT NULL
"""

_RATINGS = f"""
SELECT director, sum(rating) AS total_rating, count(*) AS titles, sum(rating) / count(*) AS avg_rating
FROM ({_CREDITS}) GROUP BY director
"""

_CONFORMED = f"""
SELECT movies, year_from, year_to, genre, rating, plot, {_decode('stars')} AS stars, {_decode('directors')} AS directors,
       votes, {_int_rule('runtime')} AS runtime, gross
FROM stored_catalog
"""



def _parsed(records: str, keep: str) -> str:
    """Valid records parsed into catalog columns, after the columns ``keep``."""
    return f"""
SELECT {keep}, movies, {_year('year', 1)} AS year_from, {_year('year', 2)} AS year_to, genre,
       {_decimal_rule('rating')} AS rating, one_line AS plot,
       {_distinct_split(_STARS)} AS stars, {_distinct_split(_DIRECTORS)} AS directors,
       {_int_rule('votes')} AS votes, {_int_rule('runtime')} AS runtime, {_millions('gross')} AS gross
FROM (SELECT *, stars AS s FROM (
    SELECT drop_id, id, movies, year, {_clean('genre')} AS genre, rating, {_clean('one_line')} AS one_line,
           {_clean('stars')} AS stars, votes, runtime, gross
    FROM ({records})))
"""


_TYPED = _parsed(f"""
SELECT * FROM ({_VALID_ROWS}) QUALIFY row_number() OVER (PARTITION BY drop_id, movies ORDER BY id DESC, {_TIES}) = 1
""", "drop_id")

CLEAN_CATALOG_SQL = _TYPED

BEST_DIRECTOR_SQL = f"""
SELECT director AS best_director, avg_rating FROM ({_RATINGS}) ORDER BY avg_rating DESC, director ASC LIMIT 1
"""

BEST_DIRECTOR_TRIMMED_SQL = f"""
WITH c AS (SELECT {_strip('director')} AS director, rating FROM ({_CREDITS}))
SELECT director AS best_director, sum(rating) / count(*) AS avg_rating FROM c WHERE director <> ''
GROUP BY director ORDER BY avg_rating DESC, director ASC LIMIT 1
"""

EXPLODE_CREDITS_SQL = _CREDITS

DIRECTOR_RATINGS_SQL = _RATINGS

DIRECTOR_LEADERBOARD_SQL = f"""
SELECT director, avg_rating, titles, CAST(rank() OVER (ORDER BY avg_rating DESC) AS INTEGER) AS rank FROM ({_RATINGS})
"""

STAR_RATINGS_SQL = f"""
SELECT star, sum(rating) AS total_rating, count(*) AS titles, sum(rating) / count(*) AS avg_rating
FROM (SELECT unnest(sl) AS star, rating FROM ({_DECODED}) WHERE rating IS NOT NULL)
WHERE star IS NOT NULL GROUP BY star
"""

TITLES_PER_DIRECTOR_SQL = f"""
SELECT director, count(*) AS titles, count(rating) AS rated_titles
FROM (SELECT unnest(dl) AS director, rating FROM ({_DECODED})) WHERE director IS NOT NULL GROUP BY director
"""

DIRECTOR_NAME_VARIANTS_SQL = f"""
WITH items AS (SELECT name FROM (SELECT unnest(dl) AS name FROM ({_DECODED})) WHERE name IS NOT NULL),
spellings AS (SELECT name, count(*) AS n FROM items GROUP BY name)
SELECT lower({_strip('name')}) AS folded, list_sort(list(name)) AS variants, sum(n) AS credits
FROM spellings GROUP BY 1 HAVING count(*) >= 2
"""

TITLES_BETWEEN_YEARS_SQL = "SELECT * FROM stored_catalog WHERE year_from >= 1990 AND year_to <= 1999"

SQL_QUERY_SQL = TITLES_BETWEEN_YEARS_SQL

TITLES_BY_GENRE_SQL = "SELECT * FROM stored_catalog WHERE genre ILIKE '%music%'"

TITLES_BY_DIRECTOR_SQL = f"""
SELECT * EXCLUDE (dl, sl) FROM ({_DECODED})
WHERE coalesce(len(list_filter(dl, lambda x: lower(x) = 'oribel tansworth')) > 0, false)
"""

def _year_value(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS BIGINT) END"


_VALIDATED = f"""
SELECT request_id, route, asked_at, genre, director, {_year_value('start_year')} AS s, {_year_value('end_year')} AS e,
  CASE route
    WHEN 'years' THEN coalesce({_year_value('start_year')} BETWEEN 1800 AND year(asked_at AT TIME ZONE 'UTC')
                     AND {_year_value('end_year')} BETWEEN 1800 AND year(asked_at AT TIME ZONE 'UTC')
                     AND {_year_value('end_year')} >= {_year_value('start_year')}, false)
    WHEN 'genre' THEN genre IS NOT NULL AND NOT regexp_matches(genre, '^{_SPACE}*$')
    WHEN 'director' THEN director IS NOT NULL AND NOT regexp_matches(director, '^{_SPACE}*$')
    WHEN 'best_director' THEN true
    ELSE false END AS valid
FROM search_requests
"""

VALIDATE_REQUESTS_SQL = f"SELECT request_id, route, valid FROM ({_VALIDATED})"

ANSWER_SEARCH_REQUESTS_SQL = f"""
WITH v AS ({_VALIDATED}),
d AS ({_DECODED}),
best AS ({BEST_DIRECTOR_SQL}),
y AS (SELECT v.request_id, count(d.year_from) AS hits
      FROM v LEFT JOIN d ON d.year_from >= v.s AND d.year_to <= v.e
      WHERE v.valid AND v.route = 'years' GROUP BY v.request_id),
g AS (SELECT v.request_id, count(d.genre) AS hits
      FROM v LEFT JOIN d ON d.genre ILIKE '%' || replace(v.genre, '\\', '\\\\') || '%' ESCAPE '\\'
      WHERE v.valid AND v.route = 'genre' GROUP BY v.request_id),
r AS (SELECT v.request_id, count(d.dl) AS hits
      FROM v LEFT JOIN d ON len(list_filter(d.dl, lambda x: lower(x) LIKE lower(replace(v.director, '\\', '\\\\')) ESCAPE '\\')) > 0
      WHERE v.valid AND v.route = 'director' GROUP BY v.request_id),
h AS (SELECT * FROM y UNION ALL SELECT * FROM g UNION ALL SELECT * FROM r)
SELECT v.request_id, CASE WHEN v.valid THEN 200 ELSE 400 END AS status, h.hits,
       CASE WHEN v.valid AND v.route = 'best_director' THEN (SELECT best_director FROM best) END AS best_director,
       CASE WHEN v.valid AND v.route = 'best_director' THEN (SELECT avg_rating FROM best) END AS avg_rating
FROM v LEFT JOIN h USING (request_id)
"""

DROP_MANIFEST_CHECK_SQL = """
WITH ids AS (SELECT drop_id FROM listing_drops UNION SELECT drop_id FROM listing_rows),
actual AS (SELECT drop_id, count(*) AS n FROM listing_rows
           WHERE NOT (row_no IS NULL AND coalesce(movies = 'MOVIES', false)) GROUP BY drop_id)
SELECT ids.drop_id, d.declared_rows, coalesce(a.n, 0) AS actual_rows,
       coalesce(d.declared_rows = coalesce(a.n, 0), false) AS matches
FROM ids LEFT JOIN listing_drops d USING (drop_id) LEFT JOIN actual a USING (drop_id)
"""

REDELIVERED_DROPS_SQL = """
WITH ranked AS (
  SELECT drop_id, file_name, first(drop_id) OVER w AS original_drop_id, row_number() OVER w AS n
  FROM listing_drops WINDOW w AS (PARTITION BY file_name ORDER BY landed_at, drop_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pairs AS (SELECT drop_id, file_name, original_drop_id FROM ranked WHERE n > 1),
content AS (SELECT drop_id, list_sort(list(to_json(struct_pack(row_no, movies, year, genre, rating, one_line, stars,
                                                    votes, runtime, gross)))) AS rows_json
            FROM listing_rows GROUP BY drop_id)
SELECT p.drop_id, p.file_name, p.original_drop_id,
       coalesce(a.rows_json, []) = coalesce(b.rows_json, []) AS same_content
FROM pairs p LEFT JOIN content a ON a.drop_id = p.drop_id LEFT JOIN content b ON b.drop_id = p.original_drop_id
"""

TITLE_COLLISIONS_SQL = f"""
SELECT movies, count(*) AS records, count(DISTINCT year) AS distinct_years
FROM ({_VALID_ROWS}) WHERE movies IS NOT NULL GROUP BY movies HAVING count(DISTINCT year) > 1
"""

QUARANTINE_LISTING_ROWS_SQL = f"""
SELECT drop_id, row_no, movies,
       CASE WHEN row_no IS NULL AND coalesce(movies = 'MOVIES', false) THEN 'header' ELSE 'bad_id' END AS reason
FROM listing_rows WHERE {_int_rule('row_no')} IS NULL
"""

DROP_INVALID_IDS_SQL = _VALID_ROWS

CAST_COLUMNS_SQL = f"""
SELECT drop_id, row_no, movies, year, genre, rating, one_line, stars, {_int_rule('votes')} AS votes,
       {_int_rule('runtime')} AS runtime, gross FROM listing_rows
"""

RENAME_COLUMNS_SQL = """
SELECT drop_id, row_no AS id, movies, year, genre, rating, one_line AS plot, stars, votes, runtime, gross
FROM listing_rows
"""

DROP_NULL_ROWS_SQL = "SELECT * FROM listing_rows WHERE movies IS NOT NULL"

APPLY_COLUMN_SPEC_SQL = f"""
SELECT drop_id, id, movies, year, {_clean('genre')} AS genre, rating, {_clean('one_line')} AS plot,
       {_clean('stars')} AS stars, votes, runtime, gross FROM ({_VALID_ROWS})
"""

CLEAN_TEXT_SQL = f"""
SELECT drop_id, row_no, {_clean('genre')} AS genre, {_clean('one_line')} AS one_line, {_clean('stars')} AS stars
FROM listing_rows
"""

YEAR_SPAN_SQL = f"""
SELECT drop_id, row_no, year, {_year('year', 1)} AS year_from, {_year('year', 2)} AS year_to FROM listing_rows
"""

_CLEANED_STARS = f"SELECT drop_id, row_no, {_clean('stars')} AS s FROM listing_rows"

LABELLED_SEGMENT_SQL = f"""
SELECT drop_id, row_no, {_DIRECTORS} AS directors_text, {_STARS} AS stars_text FROM ({_CLEANED_STARS})
"""

DISTINCT_LIST_JSON_SQL = f"""
SELECT drop_id, row_no, CAST(to_json({_distinct_split(_DIRECTORS)}) AS VARCHAR) AS directors_json,
       CAST(to_json({_distinct_split(_STARS)}) AS VARCHAR) AS stars_json FROM ({_CLEANED_STARS})
"""

PARSE_CREDITS_SQL = f"""
SELECT drop_id, row_no, {_distinct_split(_DIRECTORS)} AS directors, {_distinct_split(_STARS)} AS stars
FROM ({_CLEANED_STARS})
"""

PARSE_MILLIONS_SQL = f"SELECT drop_id, row_no, gross, {_millions('gross')} AS gross_value FROM listing_rows"

DECODE_JSON_LIST_SQL = f"SELECT movies, {_decode('stars')} AS stars, {_decode('directors')} AS directors FROM stored_catalog"

CONFORM_SCHEMA_SQL = _CONFORMED

JSON_EXPORT_SQL = "SELECT * FROM stored_catalog"

CREATE_IF_ABSENT_SQL = _CONFORMED

CSV_SCAN_SQL = "SELECT * FROM listing_drops"

CATALOG_NULL_PROFILE_SQL = f"""
WITH c AS ({_CONFORMED})
SELECT column_name, (SELECT count(*) FROM c) AS rows, nulls FROM (
  SELECT 'movies' AS column_name, count(*) FILTER (WHERE movies IS NULL) AS nulls FROM c UNION ALL
  SELECT 'year_from', count(*) FILTER (WHERE year_from IS NULL) FROM c UNION ALL
  SELECT 'year_to', count(*) FILTER (WHERE year_to IS NULL) FROM c UNION ALL
  SELECT 'genre', count(*) FILTER (WHERE genre IS NULL) FROM c UNION ALL
  SELECT 'rating', count(*) FILTER (WHERE rating IS NULL) FROM c UNION ALL
  SELECT 'plot', count(*) FILTER (WHERE plot IS NULL) FROM c UNION ALL
  SELECT 'stars', count(*) FILTER (WHERE stars IS NULL) FROM c UNION ALL
  SELECT 'directors', count(*) FILTER (WHERE directors IS NULL) FROM c UNION ALL
  SELECT 'votes', count(*) FILTER (WHERE votes IS NULL) FROM c UNION ALL
  SELECT 'runtime', count(*) FILTER (WHERE runtime IS NULL) FROM c UNION ALL
  SELECT 'gross', count(*) FILTER (WHERE gross IS NULL) FROM c)
"""

FIELD_PARSE_FAILURES_SQL = f"""
WITH v AS (SELECT *, {_clean('stars')} AS s FROM ({_VALID_ROWS}))
SELECT drop_id, id, field, raw FROM (
  SELECT drop_id, id, 'year' AS field, year AS raw, {_year('year', 1)} AS parsed FROM v UNION ALL
  SELECT drop_id, id, 'rating', rating, CAST({_decimal_rule('rating')} AS VARCHAR) FROM v UNION ALL
  SELECT drop_id, id, 'credits', stars, CAST(coalesce(CAST({_DIRECTORS} AS VARCHAR), CAST({_STARS} AS VARCHAR)) AS VARCHAR) FROM v UNION ALL
  SELECT drop_id, id, 'votes', votes, CAST({_int_rule('votes')} AS VARCHAR) FROM v UNION ALL
  SELECT drop_id, id, 'runtime', runtime, CAST({_int_rule('runtime')} AS VARCHAR) FROM v UNION ALL
  SELECT drop_id, id, 'gross', gross, CAST({_millions('gross')} AS VARCHAR) FROM v)
WHERE raw IS NOT NULL AND parsed IS NULL
"""

_INCOMING = f"""
SELECT t.* EXCLUDE (drop_id) FROM ({_TYPED}) t JOIN listing_drops d USING (drop_id)
QUALIFY row_number() OVER (PARTITION BY t.movies ORDER BY d.landed_at DESC, d.drop_id DESC) = 1
"""

LOAD_CATALOG_SQL = f"""
WITH incoming AS ({_INCOMING}), stored AS ({_CONFORMED})
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.movies IS NOT DISTINCT FROM s.movies)
UNION ALL SELECT * FROM incoming
"""

CATALOG_WRITE_SQL = LOAD_CATALOG_SQL
STREAM_REFRESH_SQL = LOAD_CATALOG_SQL
SCHEDULED_REFRESH_SQL = LOAD_CATALOG_SQL

CATALOG_AS_OF_SQL = f"""
WITH incoming AS (
  SELECT t.* EXCLUDE (drop_id) FROM ({_TYPED}) t JOIN listing_drops d USING (drop_id)
  WHERE d.landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY t.movies ORDER BY d.landed_at DESC, d.drop_id DESC) = 1),
stored AS ({_CONFORMED})
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.movies IS NOT DISTINCT FROM s.movies)
UNION ALL SELECT * FROM incoming
"""

UPSERT_BY_KEY_SQL = f"""
WITH latest AS (SELECT drop_id FROM listing_drops ORDER BY landed_at DESC, drop_id DESC LIMIT 1),
incoming AS (SELECT * EXCLUDE (drop_id) FROM ({_TYPED}) WHERE drop_id IN (SELECT drop_id FROM latest)),
stored AS ({_CONFORMED})
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.movies IS NOT DISTINCT FROM s.movies)
UNION ALL SELECT * FROM incoming
"""

STREAM_DROP_AUDIT_SQL = f"""
SELECT drop_id,
       count(*) FILTER (WHERE NOT (row_no IS NULL AND coalesce(movies = 'MOVIES', false))) AS records,
       count(*) FILTER (WHERE {_int_rule('row_no')} IS NOT NULL) AS kept,
       count(*) FILTER (WHERE NOT (row_no IS NULL AND coalesce(movies = 'MOVIES', false)))
         - count(*) FILTER (WHERE {_int_rule('row_no')} IS NOT NULL) AS rejected,
       count(DISTINCT movies) FILTER (WHERE {_int_rule('row_no')} IS NOT NULL) AS titles
FROM listing_rows WHERE drop_id IN (SELECT drop_id FROM listing_drops) GROUP BY drop_id
"""

STREAM_ANSWER_REQUESTS_SQL = ANSWER_SEARCH_REQUESTS_SQL

CATALOG_CHANGES_SQL = f"""
WITH before AS ({_CONFORMED}), after AS ({LOAD_CATALOG_SQL})
SELECT coalesce(a.movies, b.movies) AS movies,
       CASE WHEN b.movies IS NULL THEN 'inserted'
            WHEN a.movies IS NULL THEN 'deleted'
            WHEN a.year_from IS NOT DISTINCT FROM b.year_from AND a.year_to IS NOT DISTINCT FROM b.year_to
             AND a.genre IS NOT DISTINCT FROM b.genre AND a.rating IS NOT DISTINCT FROM b.rating
             AND a.plot IS NOT DISTINCT FROM b.plot AND a.stars IS NOT DISTINCT FROM b.stars
             AND a.directors IS NOT DISTINCT FROM b.directors AND a.votes IS NOT DISTINCT FROM b.votes
             AND a.runtime IS NOT DISTINCT FROM b.runtime AND a.gross IS NOT DISTINCT FROM b.gross
            THEN 'unchanged' ELSE 'updated' END AS change
FROM (SELECT * FROM after WHERE movies IS NOT NULL) a
FULL OUTER JOIN (SELECT * FROM before WHERE movies IS NOT NULL) b ON a.movies = b.movies
"""

LATEST_RECORD_PER_TITLE_SQL = f"""
SELECT v.movies, v.drop_id, d.landed_at, v.id, v.year, v.genre, v.rating, v.one_line, v.stars, v.votes, v.runtime,
       v.gross
FROM ({_VALID_ROWS}) v JOIN listing_drops d USING (drop_id)
QUALIFY row_number() OVER (PARTITION BY v.movies ORDER BY d.landed_at DESC, v.drop_id DESC, v.id DESC,
                           {", ".join("v." + t for t in _TIES.split(", "))}) = 1
"""

KEEP_FIRST_PER_KEY_SQL = f"""
SELECT * FROM ({_VALID_ROWS}) QUALIFY row_number() OVER (PARTITION BY drop_id, movies ORDER BY id DESC, {_TIES}) = 1
"""

# Name of each job, as registered, and the statement that states its rows.
BY_JOB = {
}

# Jobs that need files made from the tables first; their rows equal these statements.
BY_FILE_JOB = {
    "json_export": JSON_EXPORT_SQL,
    "stream_drop_audit": STREAM_DROP_AUDIT_SQL,
    "stream_answer_requests": STREAM_ANSWER_REQUESTS_SQL,
}

GENRE_TITLE_COUNTS_SQL = f"""
SELECT genre, count(*) AS titles FROM (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(genre, ','), lambda g: {_strip('g')}),
                                          lambda g: g <> ''))) AS genre
  FROM stored_catalog WHERE genre IS NOT NULL)
GROUP BY genre
"""

REQUEST_OUTCOMES_BY_DAY_SQL = f"""
SELECT CAST(asked_at AT TIME ZONE 'UTC' AS DATE) AS day, route, count(*) AS requests,
       count(*) FILTER (WHERE NOT valid) AS rejected
FROM ({_VALIDATED}) GROUP BY 1, 2
"""

TOP_SEARCH_TERMS_SQL = f"""
SELECT route, term, requests, CAST(rank AS INTEGER) AS rank FROM (
  SELECT route, term, count(*) AS requests,
         row_number() OVER (PARTITION BY route ORDER BY count(*) DESC, term) AS rank
  FROM (SELECT route, lower({_strip('coalesce(genre, director)')}) AS term FROM ({_VALIDATED})
        WHERE valid AND route IN ('genre', 'director'))
  GROUP BY route, term)
WHERE rank <= 10
"""

BY_JOB.update({
})

CSV_SCAN_MULTILINE_SQL = """
SELECT drop_id, row_no, movies, year, genre, rating, one_line, stars, votes, runtime, gross
FROM listing_rows WHERE drop_id IN (SELECT drop_id FROM listing_drops)
"""

LOWERCASE_NAMES_SQL = """
SELECT drop_id AS drop_id, row_no AS _c0, movies AS movies, year AS year, genre AS genre, rating AS rating,
       one_line AS "one-line", stars AS stars, votes AS votes, runtime AS runtime, gross AS gross
FROM listing_rows
"""

BY_FILE_JOB.update({
    "lowercase_names": LOWERCASE_NAMES_SQL,
})

MAP_COLUMNS_SQL = f"""
SELECT drop_id, row_no, upper(movies) AS movies, year, replace({_clean('genre')}, ', ', ',') AS genre, rating, one_line,
       stars, votes, runtime, gross FROM listing_rows
"""

MATCHING_ROWS_SQL = f"""
WITH v AS (SELECT * FROM ({_VALIDATED}) WHERE valid)
SELECT v.request_id, d.* EXCLUDE (dl, sl) FROM v JOIN ({_DECODED}) d ON
  (v.route = 'years' AND d.year_from >= v.s AND d.year_to <= v.e)
  OR (v.route = 'genre' AND d.genre ILIKE '%' || replace(v.genre, '\\', '\\\\') || '%' ESCAPE '\\')
  OR (v.route = 'director' AND len(list_filter(d.dl, lambda x: lower(x) LIKE lower(replace(v.director, '\\', '\\\\'))
                                                             ESCAPE '\\')) > 0)
"""

DROP_LANDING_DELAYS_SQL = """
SELECT drop_id, feed, (epoch_us(landed_at) - epoch_us(exported_at)) / 3.6e9 AS delay_hours,
       coalesce(max(landed_at) OVER (ORDER BY exported_at, drop_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                > landed_at, false) AS out_of_order
FROM listing_drops
"""

TITLE_RATING_DRIFT_SQL = f"""
SELECT movies, count(*) AS records, count(DISTINCT rating) AS ratings, min(rating) AS lowest, max(rating) AS highest
FROM (SELECT movies, {_decimal_rule('rating')} AS rating FROM ({_VALID_ROWS}))
WHERE movies IS NOT NULL AND rating IS NOT NULL GROUP BY movies HAVING count(DISTINCT rating) > 1
"""

DIRECTOR_FILMOGRAPHY_SQL = f"""
SELECT director, movies, year_from, year_to, rating
FROM (SELECT unnest(dl) AS director, movies, year_from, year_to, rating FROM ({_DECODED}))
WHERE director IS NOT NULL
"""

TITLE_CASE_VARIANTS_SQL = f"""
WITH spellings AS (SELECT movies, count(*) AS n FROM ({LOAD_CATALOG_SQL}) WHERE movies IS NOT NULL GROUP BY movies)
SELECT lower({_strip('movies')}) AS folded, list_sort(list(movies)) AS variants, sum(n) AS rows
FROM spellings GROUP BY 1 HAVING count(*) >= 2
"""

REQUEST_MATCHES_SQL = f"SELECT * FROM ({MATCHING_ROWS_SQL}) WHERE request_id % 100 = 0"

GENRE_RATINGS_SQL = f"""
SELECT genre, count(*) AS titles, count(rating) AS rated_titles, sum(rating) / count(rating) AS avg_rating FROM (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(genre, ','), lambda g: {_strip('g')}),
                                          lambda g: g <> ''))) AS genre, rating
  FROM stored_catalog WHERE genre IS NOT NULL)
GROUP BY genre
"""

DIRECTOR_DECADE_RATINGS_SQL = f"""
SELECT director, decade, count(*) AS titles, sum(rating) / count(*) AS avg_rating FROM (
  SELECT unnest(dl) AS director, CAST(floor(year_from / 10) * 10 AS INTEGER) AS decade, rating
  FROM ({_DECODED}) WHERE rating IS NOT NULL AND year_from IS NOT NULL)
WHERE director IS NOT NULL GROUP BY director, decade
"""

_VALUES = ("year_from", "year_to", "genre", "rating", "plot", "stars", "directors", "votes", "runtime", "gross")
_PACKED = f"struct_pack({', '.join(f'{c} := {c}' for c in _VALUES)})"

TITLE_HISTORY_SQL = f"""
WITH steps AS (
  SELECT movies, NULL::TIMESTAMPTZ AS landed, {_PACKED} AS v FROM ({_CONFORMED}) WHERE movies IS NOT NULL
  UNION ALL
  SELECT * FROM (
    SELECT t.movies, d.landed_at AS landed, {_PACKED} AS v FROM ({_TYPED}) t JOIN listing_drops d USING (drop_id)
    WHERE t.movies IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.movies, d.landed_at ORDER BY d.drop_id DESC) = 1)),
marked AS (
  SELECT *, lag(v) OVER w AS before, lag(landed) OVER w AS at_before,
         count(*) FILTER (WHERE landed IS NULL) OVER (PARTITION BY movies) AS stored
  FROM steps WINDOW w AS (PARTITION BY movies ORDER BY landed NULLS FIRST)),
versions AS (SELECT movies, landed, v FROM marked
             WHERE landed IS NULL OR before IS DISTINCT FROM v OR (at_before IS NULL AND stored > 1)),
ended AS (SELECT a.movies, a.landed, a.v, (SELECT min(b.landed) FROM versions b WHERE b.movies = a.movies AND (a.landed IS NULL OR b.landed > a.landed)) AS until
          FROM versions a)
SELECT movies, landed AS valid_from, until AS valid_to, {", ".join(f"v.{c} AS {c}" for c in _VALUES)} FROM ended
"""

LOAD_HISTORY_SQL = f"""
WITH loads AS (SELECT drop_id, landed_at, row_number() OVER (ORDER BY landed_at, drop_id) AS snapshot FROM listing_drops),
steps AS (
  SELECT 0 AS snapshot, movies, {_PACKED} AS v FROM ({_CONFORMED})
  UNION ALL SELECT l.snapshot, t.movies, {_PACKED} AS v FROM ({_TYPED}) t JOIN loads l USING (drop_id)),
marked AS (
  SELECT *, lag(v) OVER w AS before, coalesce(lag(snapshot) OVER w, 0) = 0 AS is_first,
         count(*) FILTER (WHERE snapshot = 0) OVER (PARTITION BY movies) AS stored
  FROM steps WINDOW w AS (PARTITION BY movies ORDER BY snapshot)),
effects AS (
  SELECT snapshot,
         count(*) FILTER (WHERE movies IS NOT NULL AND is_first AND stored = 0) AS inserted,
         count(*) FILTER (WHERE movies IS NOT NULL AND (CASE WHEN is_first THEN stored > 1 OR (stored = 1 AND before IS DISTINCT FROM v)
                                                             ELSE before IS DISTINCT FROM v END)) AS updated,
         sum(CASE WHEN is_first THEN 1 - stored ELSE 0 END) AS added
  FROM marked WHERE snapshot > 0 GROUP BY snapshot)
SELECT l.snapshot, l.drop_id, max(l.landed_at) OVER (ORDER BY l.snapshot) AS latest_landing,
       (SELECT count(*) FROM stored_catalog) + CAST(coalesce(sum(e.added) OVER (ORDER BY l.snapshot), 0) AS BIGINT) AS rows,
       coalesce(e.inserted, 0) AS inserted, coalesce(e.updated, 0) AS updated
FROM loads l LEFT JOIN effects e USING (snapshot)
"""


def _newest(column: str) -> str:
    known = f"{column} IS NOT NULL" + (f" AND {column} <> ''" if column in ("movies", "genre", "plot") else "")
    return (f"first({column} ORDER BY landed DESC NULLS LAST, drop_id DESC NULLS LAST, id DESC NULLS LAST, {column} DESC) "
            f"FILTER (WHERE {known}) AS {column}")


CONSOLIDATED_WORKS_SQL = f"""
WITH known AS (
  SELECT NULL::TIMESTAMPTZ AS landed, NULL::BIGINT AS drop_id, NULL::INTEGER AS id, c.* FROM ({_CONFORMED}) c
  UNION ALL
  SELECT d.landed_at, t.* FROM ({_parsed(_VALID_ROWS, "drop_id, id")}) t JOIN listing_drops d USING (drop_id))
SELECT lower({_strip('movies')}) AS work, {_newest('movies')}, year_from,
       {", ".join(_newest(c) for c in _VALUES if c != "year_from")}, count(*) AS records
FROM known WHERE movies IS NOT NULL GROUP BY lower({_strip('movies')}), year_from
"""

VERIFIED_LOAD_SQL = f"""
WITH passing AS (SELECT drop_id FROM ({DROP_MANIFEST_CHECK_SQL}) WHERE matches),
incoming AS (
  SELECT t.* EXCLUDE (drop_id) FROM ({_TYPED}) t JOIN listing_drops d USING (drop_id)
  WHERE drop_id IN (SELECT drop_id FROM passing)
  QUALIFY row_number() OVER (PARTITION BY t.movies ORDER BY d.landed_at DESC, d.drop_id DESC) = 1),
stored AS ({_CONFORMED})
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.movies IS NOT DISTINCT FROM s.movies)
UNION ALL SELECT * FROM incoming
"""

STORE_EXPORT_SQL = f"""
WITH incoming AS ({_INCOMING})
SELECT * FROM stored_catalog s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.movies IS NOT DISTINCT FROM s.movies)
UNION ALL
SELECT movies, year_from, year_to, genre, rating, plot, CAST(to_json(stars) AS VARCHAR), CAST(to_json(directors) AS VARCHAR),
       votes, CAST(runtime AS VARCHAR), gross
FROM incoming
"""


def _year_fault(name: str) -> str:
    return (f"CASE WHEN {name} IS NULL THEN 'missing' WHEN NOT regexp_matches({_strip(name)}, '^[+-]?[0-9]+$') THEN 'not_integer' "
            f"WHEN NOT coalesce({_year_value(name)} BETWEEN 1800 AND year(asked_at AT TIME ZONE 'UTC'), false) THEN 'out_of_range' END")


REJECTED_REQUESTS_SQL = f"""
WITH years AS (SELECT *, {_year_fault('start_year')} AS f, {_year_fault('end_year')} AS t FROM search_requests WHERE route = 'years')
SELECT request_id, route, 'start_year' AS parameter, start_year AS value, f AS reason FROM years WHERE f IS NOT NULL
UNION ALL SELECT request_id, route, 'end_year', end_year, t FROM years WHERE t IS NOT NULL
UNION ALL SELECT request_id, route, 'end_year', end_year, 'before_start' FROM years
  WHERE f IS NULL AND t IS NULL AND {_year_value('end_year')} < {_year_value('start_year')}
UNION ALL SELECT request_id, route, 'genre', genre, 'empty' FROM search_requests
  WHERE route = 'genre' AND (genre IS NULL OR regexp_matches(genre, '^{_SPACE}*$'))
UNION ALL SELECT request_id, route, 'director', director, 'empty' FROM search_requests
  WHERE route = 'director' AND (director IS NULL OR regexp_matches(director, '^{_SPACE}*$'))
UNION ALL SELECT request_id, route, 'route', route, 'unknown' FROM search_requests
  WHERE route NOT IN ('years', 'genre', 'director', 'best_director')
"""


def _finds(names: str) -> str:
    """Whether a term (t.route, t.term) matches a row c whose lists of names are ``names``."""
    pattern = "replace(t.term, '\\', '\\\\')"
    return (f"CASE t.route WHEN 'genre' THEN coalesce(lower(c.genre) LIKE '%' || {pattern} || '%' ESCAPE '\\', false) "
            f"ELSE coalesce(len(list_filter({names}, lambda x: lower(x) LIKE {pattern} ESCAPE '\\')) > 0, false) END")


UNMET_SEARCHES_SQL = f"""
WITH terms AS (SELECT route, lower(coalesce(genre, director)) AS term, count(*) AS requests FROM (
    SELECT route, CASE WHEN route = 'genre' THEN genre END AS genre, CASE WHEN route = 'director' THEN director END AS director
    FROM ({_VALIDATED}) WHERE valid AND route IN ('genre', 'director')) GROUP BY 1, 2),
stored AS ({_DECODED}), loaded AS ({LOAD_CATALOG_SQL}),
unmet AS (SELECT t.* FROM terms t WHERE NOT EXISTS (SELECT 1 FROM stored c WHERE {_finds('c.dl')}))
SELECT t.route, t.term, t.requests, (SELECT count(*) FROM loaded c WHERE {_finds('c.directors')}) AS hits_after_load FROM unmet t
"""

BY_JOB.update({
})
BY_FILE_JOB.update({})

_CREDITED = f"""
SELECT DISTINCT movies, person FROM (
  SELECT movies, {_strip('name')} AS person
  FROM (SELECT movies, unnest(list_concat(coalesce(dl, []), coalesce(sl, []))) AS name FROM ({_DECODED}) WHERE movies IS NOT NULL))
WHERE person <> ''
"""

RELATED_TITLES_SQL = f"""
WITH p AS ({_CREDITED}), n AS (SELECT person, count(*) AS titles FROM p GROUP BY person),
s AS (SELECT a.movies, b.movies AS related, round(sum(1 / n.titles::DOUBLE), 9) AS score
      FROM p a JOIN p b USING (person) JOIN n USING (person) WHERE a.movies <> b.movies GROUP BY 1, 2)
SELECT movies, row_number() OVER (PARTITION BY movies ORDER BY score DESC, related) AS rank, related, score
FROM s QUALIFY rank <= 10
"""

RANKED_TEXT_SEARCH_SQL = """
WITH r AS (SELECT row_number() OVER () AS row, movies, year_from, year_to, plot,
                  regexp_extract_all(lower(concat_ws(' ', movies, plot)), '[\\p{L}\\p{M}\\p{Nd}]+') AS words FROM stored_catalog),
a AS (SELECT count(*) AS n, avg(len(words)) AS a FROM r),
f AS (SELECT row, word, count(*) AS f FROM (SELECT row, unnest(words) AS word FROM r) WHERE word IN ('the', 'stolen', 'letter') GROUP BY 1, 2),
d AS (SELECT word, count(*) AS d FROM f GROUP BY word),
s AS (SELECT row, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / a)) AS score
      FROM f JOIN d USING (word) JOIN r USING (row), a GROUP BY row)
SELECT movies, year_from, year_to, plot, score FROM r JOIN s USING (row)
"""

STALE_OVERWRITES_SQL = f"""
WITH t AS (SELECT t.*, d.landed_at, d.exported_at FROM ({_TYPED}) t JOIN listing_drops d USING (drop_id) WHERE movies IS NOT NULL),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY movies ORDER BY landed_at DESC NULLS LAST, drop_id DESC) = 1),
n AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY movies ORDER BY exported_at DESC NULLS LAST, landed_at DESC NULLS LAST, drop_id DESC) = 1)
SELECT movies, l.drop_id AS loaded_drop_id, l.exported_at AS loaded_exported_at, n.drop_id AS newest_drop_id, n.exported_at AS newest_exported_at,
       list_filter([{', '.join(f"CASE WHEN l.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _VALUES)}], lambda c: c IS NOT NULL) AS changed
FROM l JOIN n USING (movies) WHERE n.exported_at > l.exported_at
"""

BY_JOB.update({
})

# Which numbers the ids are is left open, so the statement has none.
LINKED_CREDITS_SQL = f"""
WITH loaded AS ({LOAD_CATALOG_SQL}),
listed AS (SELECT row_number() OVER () AS row, movies, unnest(['director', 'star']) AS role, unnest([directors, stars]) AS names
           FROM loaded WHERE movies IS NOT NULL),
placed AS (SELECT row, movies, role, {_strip('unnest(names)')} AS person, unnest(range(len(names))) AS place FROM listed WHERE len(names) > 0),
firsts AS (SELECT row, movies, role, person, min(place) AS place FROM placed WHERE person <> '' GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY row, role ORDER BY place) AS position FROM firsts)
SELECT movies, role, min(position) AS position, person FROM numbered GROUP BY movies, role, person
"""
