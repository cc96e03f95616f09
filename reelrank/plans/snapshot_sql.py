"""SQL (DuckDB dialect) stating what the trending-snapshot jobs return.

Each constant states, over views named like the input tables, what the job
of the same name returns; the tests compare the two.
"""

from __future__ import annotations

_OK = """(status = 200 AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                  THEN coalesce(json_type(body, '$.results') = 'ARRAY'
                                AND json_array_length(body, '$.results') > 0, false)
                  ELSE false END)"""

_RECORDS = f"""
fetches AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, feed, page ORDER BY fetched_at, fetch_id) AS rn
  FROM feed_pages WHERE page BETWEEN 1 AND 2
),
firsts AS (SELECT run_date, feed, page, fetch_id, body, {_OK} AS ok FROM fetches WHERE rn = 1),
usable AS (
  SELECT p.* FROM firsts p
  WHERE p.ok AND (p.page = 1 OR EXISTS (
    SELECT 1 FROM firsts p1 WHERE p1.run_date = p.run_date AND p1.feed = p.feed AND p1.page = 1 AND p1.ok))
),
elems AS (
  SELECT run_date, feed, page, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos FROM usable
),
raw AS (
  SELECT run_date, feed, page, CAST(pos AS INTEGER) AS pos,
         json_extract(body, '$.results[' || pos || ']') AS rec
  FROM elems
),
recs AS (
  SELECT run_date, feed, page, pos,
         CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id,
         json_extract_string(rec, '$.title') AS title,
         json_extract_string(rec, '$.original_language') AS original_language,
         CAST(json_extract_string(rec, '$.vote_average') AS DOUBLE) AS vote_average,
         json_extract_string(rec, '$.release_date') AS release_date,
         CAST(json_extract_string(rec, '$.popularity') AS DOUBLE) AS popularity,
         CASE WHEN json_type(rec, '$.genre_ids') = 'ARRAY'
              THEN CAST(json_extract(rec, '$.genre_ids') AS INTEGER[]) END AS genre_ids,
         json_keys(rec) AS keys
  FROM raw
),
valid AS (
  SELECT * FROM recs WHERE id IS NOT NULL AND id <> 0 AND release_date IS NOT NULL AND release_date <> ''
),
firsts_per_id AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, id ORDER BY feed, page, pos) AS k FROM valid
  ) WHERE k = 1
),
defaulted AS (
  SELECT run_date, id,
         CASE WHEN list_contains(keys, 'title') THEN title ELSE 'N/A' END AS title,
         CASE WHEN list_contains(keys, 'original_language') THEN original_language ELSE 'N/A' END AS original_language,
         CASE WHEN list_contains(keys, 'vote_average') THEN vote_average ELSE 0.0 END AS vote_average,
         release_date,
         CASE WHEN list_contains(keys, 'popularity') THEN popularity ELSE 0.0 END AS popularity,
         coalesce(genre_ids, []::INTEGER[]) AS genre_ids
  FROM firsts_per_id
),
dim_entries AS (
  SELECT run_date, unnest(range(CAST(json_array_length(body, '$.genres') AS BIGINT))) AS pos, body
  FROM genre_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                              THEN coalesce(json_type(body, '$.genres') = 'ARRAY', false) ELSE false END
),
dim_raw AS (
  SELECT run_date, pos,
         CAST(json_extract_string(body, '$.genres[' || pos || '].id') AS INTEGER) AS id,
         json_extract_string(body, '$.genres[' || pos || '].name') AS name
  FROM dim_entries
),
dim AS (
  SELECT run_date, id, arg_max(name, pos) AS name FROM dim_raw WHERE id IS NOT NULL GROUP BY run_date, id
),
gid AS (
  SELECT run_date, id, unnest(genre_ids) AS g, unnest(range(CAST(len(genre_ids) AS BIGINT))) AS gpos FROM defaulted
),
gname AS (
  SELECT gid.run_date, gid.id,
         list(CASE WHEN x.id IS NULL THEN 'Unknown' ELSE x.name END ORDER BY gpos) AS genres
  FROM gid LEFT JOIN dim x ON x.run_date = gid.run_date AND x.id = gid.g
  GROUP BY gid.run_date, gid.id
),
decoded AS (
  SELECT d.run_date, d.id, coalesce(gn.genres, []::VARCHAR[]) AS genres
  FROM defaulted d LEFT JOIN gname gn USING (run_date, id)
)
"""

GENRE_DIM_DAILY = f"WITH {_RECORDS} SELECT run_date, id, name FROM dim"

USABLE_PAGES = f"WITH {_RECORDS} SELECT run_date, feed, page, fetch_id FROM usable"

PAGE_QUARANTINE = """
SELECT fetch_id, run_date, feed, page, status,
       CASE WHEN status <> 200 THEN 'http_status'
            WHEN NOT json_valid(body) THEN 'unparseable'
            WHEN json_type(body) <> 'OBJECT' THEN 'unparseable'
            WHEN coalesce(json_type(body, '$.results'), 'NULL') <> 'ARRAY' THEN 'no_results'
            WHEN json_array_length(body, '$.results') = 0 THEN 'empty_results' END AS reason
FROM feed_pages
WHERE page <= 2 AND reason IS NOT NULL
"""

FEED_RECORDS = f"""WITH {_RECORDS}
SELECT run_date, feed, page, pos, id, title, original_language, vote_average, release_date, popularity, genre_ids
FROM recs"""

MERGE_FEEDS = f"""WITH {_RECORDS}
SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY feed, page, pos) AS priority, feed, page, pos, id
FROM recs"""

VALID_RECORDS = f"WITH {_RECORDS} SELECT run_date, feed, page, pos, id, release_date FROM valid"

FIRST_PER_ID = f"WITH {_RECORDS} SELECT run_date, id, feed, page, pos FROM firsts_per_id"

RECORD_DEFAULTS = f"""WITH {_RECORDS}
SELECT run_date, id, title, original_language, vote_average, release_date, popularity, genre_ids FROM defaulted"""

DECODE_GENRES = f"WITH {_RECORDS} SELECT run_date, id, genres FROM decoded"

TRENDING_SNAPSHOT = f"""WITH {_RECORDS}
SELECT d.run_date, d.id, d.title, d.original_language, d.vote_average, d.release_date, d.popularity, g.genres,
       year(d.run_date) AS year, month(d.run_date) AS month, day(d.run_date) AS day
FROM defaulted d JOIN decoded g USING (run_date, id)"""

SNAPSHOT_READ_BACK = f"""WITH {_RECORDS}
SELECT d.run_date, d.id, d.title, d.original_language, d.vote_average, d.release_date, d.popularity, g.genres,
       year(d.run_date) AS year, month(d.run_date) AS month, day(d.run_date) AS day
FROM defaulted d JOIN decoded g USING (run_date, id)
WHERE d.run_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-03'"""

SNAPSHOT_RERUN_DAY = f"""WITH {_RECORDS}
SELECT d.run_date, d.id, d.title, d.original_language, d.vote_average, d.release_date, d.popularity, g.genres,
       year(d.run_date) AS year, month(d.run_date) AS month, day(d.run_date) AS day
FROM defaulted d JOIN decoded g USING (run_date, id)
WHERE d.run_date <> DATE '2024-01-02'"""

SAVED_COUNT = f"""WITH {_RECORDS}
SELECT r.run_date, count(DISTINCT f.id) AS n
FROM (SELECT DISTINCT run_date FROM feed_pages) r LEFT JOIN firsts_per_id f USING (run_date)
GROUP BY r.run_date"""

_WINDOW = """
in_window AS (
  SELECT * FROM releases
  WHERE regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(release_date AS DATE) BETWEEN DATE '2014-07-03' AND DATE '2024-06-30'
),
feeds AS (
  SELECT 0 AS feed, * FROM in_window
  UNION ALL
  SELECT 1 AS feed, * FROM in_window WHERE original_language = 'hi'
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY popularity DESC NULLS LAST, id) AS place FROM feeds
)
"""

RELEASE_WINDOW = f"""WITH {_WINDOW}
SELECT id, title, original_language, vote_average, release_date, popularity, genre_ids FROM in_window"""

POPULAR_BY_FEED = f"""WITH {_WINDOW}
SELECT feed, CAST((place - 1) // 20 + 1 AS INTEGER) AS page, CAST((place - 1) % 20 AS INTEGER) AS pos, id, popularity
FROM placed WHERE place <= 40"""

LANGUAGE_FEED = f"""WITH {_WINDOW}
SELECT original_language AS language, place, id, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY original_language ORDER BY popularity DESC NULLS LAST, id) AS place
  FROM in_window WHERE original_language IS NOT NULL AND original_language <> ''
) WHERE place <= 40"""

TRENDING_FROM_RELEASES = f"""WITH {_WINDOW},
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed, place) AS k
    FROM placed WHERE place <= 40 AND id <> 0 AND release_date IS NOT NULL AND release_date <> ''
  ) WHERE k = 1
),
dim_entries AS (
  SELECT unnest(range(CAST(json_array_length(body, '$.genres') AS BIGINT))) AS pos, body
  FROM genre_responses
  WHERE run_date = DATE '2024-06-30' AND status = 200
    AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
             THEN coalesce(json_type(body, '$.genres') = 'ARRAY', false) ELSE false END
),
dim AS (
  SELECT id, arg_max(name, pos) AS name FROM (
    SELECT pos, CAST(json_extract_string(body, '$.genres[' || pos || '].id') AS INTEGER) AS id,
           json_extract_string(body, '$.genres[' || pos || '].name') AS name
    FROM dim_entries) WHERE id IS NOT NULL GROUP BY id
),
gid AS (
  SELECT id, unnest(genre_ids) AS g, unnest(range(CAST(len(genre_ids) AS BIGINT))) AS gpos FROM kept WHERE genre_ids IS NOT NULL
),
gname AS (
  SELECT gid.id, list(CASE WHEN d.id IS NULL THEN 'Unknown' ELSE d.name END ORDER BY gpos) AS genres
  FROM gid LEFT JOIN dim d ON d.id = gid.g GROUP BY gid.id
)
SELECT k.id, coalesce(title, 'N/A') AS title, coalesce(original_language, 'N/A') AS original_language,
       coalesce(vote_average, 0.0) AS vote_average, release_date, coalesce(popularity, 0.0) AS popularity,
       coalesce(gn.genres, []::VARCHAR[]) AS genres, 2024 AS year, 6 AS month, 30 AS day
FROM kept k LEFT JOIN gname gn USING (id)"""

TRENDING_MOVERS = f"""WITH {_RECORDS},
days AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS nr FROM (SELECT DISTINCT run_date FROM defaulted)),
snap AS (SELECT nr, nr + 1 AS next_nr, run_date, id, title, popularity FROM defaulted JOIN days USING (run_date)),
starts AS (SELECT s.id, s.nr, s.run_date FROM snap s WHERE NOT EXISTS (SELECT 1 FROM snap p WHERE p.id = s.id AND p.next_nr = s.nr)),
pairs AS (
  SELECT coalesce(c.nr, p.next_nr) AS day_nr, coalesce(c.nr, p.nr) AS held, coalesce(c.id, p.id) AS id,
         CASE WHEN p.id IS NULL THEN 'new' WHEN c.id IS NULL THEN 'gone' ELSE 'kept' END AS change,
         CASE WHEN c.id IS NULL THEN p.title ELSE c.title END AS title,
         c.popularity AS popularity, p.popularity AS previous_popularity
  FROM snap c FULL JOIN snap p ON c.id = p.id AND c.nr = p.next_nr
)
SELECT d.run_date, x.id, change, title, popularity, previous_popularity, max(s.run_date) AS since
FROM pairs x JOIN days d ON d.nr = x.day_nr JOIN starts s ON s.id = x.id AND s.nr <= x.held
GROUP BY ALL"""

TRENDING_BACKFILL = f"""WITH {_RECORDS},
standing AS (
  SELECT a.run_date AS of_day, c.* FROM (SELECT DISTINCT run_date FROM genre_responses) a
  JOIN release_changes c ON c.changed_on <= a.run_date
  QUALIFY row_number() OVER (PARTITION BY a.run_date, c.id ORDER BY c.changed_on DESC, c.change_id DESC) = 1
),
shown AS (
  SELECT * FROM standing
  WHERE regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND TRY_CAST(release_date AS DATE) BETWEEN of_day - 3650 AND of_day
),
listed AS (
  SELECT * FROM shown QUALIFY row_number() OVER (PARTITION BY of_day ORDER BY popularity DESC NULLS LAST, id) <= 40
  UNION
  SELECT * FROM shown WHERE original_language = 'hi'
  QUALIFY row_number() OVER (PARTITION BY of_day ORDER BY popularity DESC NULLS LAST, id) <= 40
),
ids AS (SELECT of_day, id, unnest(genre_ids) AS g, unnest(range(CAST(len(genre_ids) AS BIGINT))) AS gpos FROM listed),
names AS (
  SELECT i.of_day, i.id, list(CASE WHEN x.id IS NULL THEN 'Unknown' ELSE x.name END ORDER BY gpos) AS genres
  FROM ids i LEFT JOIN dim x ON x.run_date = i.of_day AND x.id = i.g GROUP BY i.of_day, i.id
)
SELECT l.of_day AS run_date, l.id, coalesce(title, 'N/A') AS title, coalesce(original_language, 'N/A') AS original_language,
       coalesce(vote_average, 0.0) AS vote_average, release_date, coalesce(popularity, 0.0) AS popularity,
       coalesce(n.genres, []::VARCHAR[]) AS genres, year(l.of_day) AS year, month(l.of_day) AS month, day(l.of_day) AS day
FROM listed l LEFT JOIN names n ON n.of_day = l.of_day AND n.id = l.id
WHERE l.id <> 0"""
