"""SQL (DuckDB dialect) stating what the recommender jobs return.

Each constant states, over views named like the input tables, what the job
of the same name returns. The tests run both and compare them; the SQL is
written for clarity (it scores every pair of movies) and is not how the
jobs compute.
"""

from __future__ import annotations

from reelrank.functions.genres import ALLOWED_GENRES

_ALLOWED = "[" + ", ".join(f"'{g}'" for g in ALLOWED_GENRES) + "]"

# Shared steps: cleaned genre lists, term counts, IDF, unit vectors.
_FEATURES = f"""
clean AS (
  SELECT movieId, title,
         list_filter(coalesce(string_split(genres, '|'), []::VARCHAR[]), lambda x: list_contains({_ALLOWED}, x)) AS genres
  FROM movies
),
tc AS (
  SELECT movieId, genre, count(*) AS tf
  FROM (SELECT movieId, unnest(genres) AS genre FROM clean)
  GROUP BY movieId, genre
),
idf AS (
  SELECT genre, count(*) AS df,
         ln(((SELECT count(*) FROM movies) + 1.0) / (count(*) + 1.0)) AS idf
  FROM tc GROUP BY genre
),
tfidf AS (
  SELECT movieId, genre, tf * idf AS weight FROM tc JOIN idf USING (genre)
),
normed AS (
  SELECT movieId, genre, weight, sqrt(sum(weight * weight) OVER (PARTITION BY movieId)) AS norm FROM tfidf
),
unit AS (
  SELECT movieId, genre, weight / norm AS weight FROM normed WHERE norm > 0
),
pair_dot AS (
  SELECT a.movieId AS q, b.movieId AS m, sum(a.weight * b.weight) AS s
  FROM unit a JOIN unit b USING (genre) GROUP BY a.movieId, b.movieId
)
"""

RATINGS_INGEST = """
SELECT userId, movieId, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM ratings
WHERE rating BETWEEN 0.5 AND 5.0
GROUP BY userId, movieId
"""

RATINGS_QUARANTINE = """
SELECT userId, movieId, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null_rating' ELSE 'out_of_range' END AS reason
FROM ratings
WHERE rating IS NULL OR NOT (rating BETWEEN 0.5 AND 5.0)
"""

MOVIES_INGEST = f"WITH {_FEATURES} SELECT movieId, title, genres FROM clean"

RAW_GENRE_TOKENS = """
SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
"""

TERM_COUNTS = f"WITH {_FEATURES} SELECT movieId, genre, tf FROM tc"

GENRE_IDF = f"WITH {_FEATURES} SELECT genre, df, idf FROM idf"

TFIDF_WEIGHTS = f"WITH {_FEATURES} SELECT movieId, genre, weight FROM tfidf"

UNIT_FEATURES = f"WITH {_FEATURES} SELECT movieId, genre, weight FROM unit"

RESOLVE_TITLES = """
SELECT r.title AS query_title, min(m.movieId) AS movieId
FROM (SELECT DISTINCT title FROM rec_requests WHERE kind = 'similar' AND title IS NOT NULL) r
JOIN movies m ON m.title = r.title
GROUP BY r.title
"""

SIMILAR_BY_TITLE = f"""
WITH {_FEATURES},
query AS (
  SELECT min(movieId) AS q, any_value(title) AS qt FROM movies
  WHERE title = (SELECT title FROM movies WHERE movieId = 1)
),
scored AS (
  SELECT c.movieId, c.title, coalesce(pd.s, 0.0) AS content_score
  FROM query JOIN movies c ON c.title <> query.qt
  LEFT JOIN pair_dot pd ON pd.q = query.q AND pd.m = c.movieId
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY round(content_score, 6) DESC, movieId) AS rank FROM scored
)
SELECT rank, movieId, title, content_score FROM ranked WHERE rank <= 15
"""

SIMILAR_FOR_REQUESTS = f"""
WITH {_FEATURES},
req AS (
  SELECT r.request_id, r.title AS qt, coalesce(r.top_n, 15) AS n, min(m.movieId) AS q
  FROM rec_requests r JOIN movies m ON m.title = r.title
  WHERE r.kind = 'similar' AND coalesce(r.top_n, 15) > 0
  GROUP BY r.request_id, r.title, coalesce(r.top_n, 15)
),
scored AS (
  SELECT req.request_id, req.n, c.movieId, c.title, coalesce(pd.s, 0.0) AS content_score
  FROM req JOIN movies c ON c.title <> req.qt
  LEFT JOIN pair_dot pd ON pd.q = req.q AND pd.m = c.movieId
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(content_score, 6) DESC, movieId) AS rank
  FROM scored
)
SELECT request_id, rank, movieId, title, content_score FROM ranked WHERE rank <= n
"""

SIMILAR_ALL_MOVIES = f"""
WITH {_FEATURES},
scored AS (
  SELECT q.movieId AS q, c.movieId AS m, coalesce(pd.s, 0.0) AS content_score
  FROM movies q JOIN movies c ON c.title <> q.title
  LEFT JOIN pair_dot pd ON pd.q = q.movieId AND pd.m = c.movieId
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY q ORDER BY round(content_score, 6) DESC, m) AS rank FROM scored
)
SELECT q AS movieId, rank, m AS similar_movieId, content_score FROM ranked WHERE rank <= 15
"""

UNKNOWN_REQUEST_TARGETS = """
SELECT request_id, kind, 'unknown_user' AS reason FROM rec_requests
WHERE kind IN ('collaborative', 'hybrid')
  AND (user_id IS NULL OR user_id NOT IN (SELECT DISTINCT userId FROM ratings))
UNION ALL
SELECT request_id, kind, 'unknown_title' AS reason FROM rec_requests
WHERE kind = 'similar' AND (title IS NULL OR title NOT IN (SELECT title FROM movies))
"""

CATALOGUE_CSV_ROUND_TRIP = "SELECT movieId, title, genres FROM movies"

# Shared by the SQL of jobs that take factor tables: the features
# above plus helpers over ``user_factors(id, features)`` and
# ``item_factors(id, features)`` views.
FEATURES_CTE = _FEATURES

MOVIE_RATING_STATS = f"""
WITH current AS ({RATINGS_INGEST})
SELECT m.movieId, m.title, coalesce(count(c.rating), 0) AS n_ratings, avg(c.rating) AS mean_rating,
       stddev_samp(c.rating) AS stddev_rating, max(c.rated_at) AS last_rated_at
FROM movies m LEFT JOIN current c USING (movieId)
GROUP BY m.movieId, m.title
"""

USER_RATING_STATS = f"""
WITH current AS ({RATINGS_INGEST})
SELECT userId, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM current
GROUP BY userId
"""

_BEFORE = "WITH movies AS (SELECT * FROM movies_before)"
_NAMESAKES = "SELECT title, list(movieId ORDER BY movieId) AS namesakes FROM"

SIMILAR_ALL_MOVIES_DELTA = f"""
WITH today AS (SELECT movieId, title, list_sort(genres) AS genres FROM ({MOVIES_INGEST})),
earlier AS ({_BEFORE} SELECT movieId, title, list_sort(genres) AS genres FROM ({MOVIES_INGEST})),
kept AS (
  SELECT t.movieId FROM today t JOIN earlier e ON e.movieId = t.movieId AND e.genres = t.genres
  JOIN ({_NAMESAKES} today GROUP BY title) tn ON tn.title = t.title
  JOIN ({_NAMESAKES} earlier GROUP BY title) en ON en.title = e.title AND en.namesakes = tn.namesakes
)
SELECT s.*, false AS recomputed FROM ({_BEFORE} SELECT * FROM ({SIMILAR_ALL_MOVIES})) s WHERE movieId IN (FROM kept)
UNION ALL
SELECT s.*, true AS recomputed FROM ({SIMILAR_ALL_MOVIES}) s WHERE movieId NOT IN (FROM kept)
"""
