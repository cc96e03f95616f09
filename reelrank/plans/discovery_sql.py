"""SQL (DuckDB dialect) stating what the discovery jobs return, written for clarity."""

from __future__ import annotations

from reelrank.plans.recommender_sql import RATINGS_INGEST

MOVIES_LIKED_TOGETHER = f"""
WITH liked AS (
  SELECT userId, movieId FROM ({RATINGS_INGEST}) WHERE rating >= 4.0 AND movieId IN (SELECT movieId FROM movies)
),
likes AS (SELECT movieId, count(*) AS n FROM liked GROUP BY movieId),
pairs AS (
  SELECT a.movieId, b.movieId AS similar_movieId, count(*) AS shared
  FROM liked a JOIN liked b ON a.userId = b.userId AND a.movieId <> b.movieId
  GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
  SELECT p.*, CAST(shared AS DOUBLE) / (a.n + b.n - shared) AS overlap
  FROM pairs p JOIN likes a ON a.movieId = p.movieId JOIN likes b ON b.movieId = p.similar_movieId
)
SELECT movieId, row_number() OVER (PARTITION BY movieId ORDER BY overlap DESC, similar_movieId) AS rank, similar_movieId, shared, overlap
FROM scored QUALIFY rank <= 15
"""


def _standing(key: str, other: str) -> str:
    """Number and mean of the latest earlier ratings, one for each ``other``, that share ``key`` with a rating."""
    return f"""
  SELECT userId, movieId, rated_at, count(*) AS n, avg(standing) AS mean FROM (
    SELECT a.userId, a.movieId, a.rated_at, b.{other} AS whose, arg_max(b.rating, b.rated_at) AS standing
    FROM r a JOIN r b ON a.{key} = b.{key} AND b.rated_at < a.rated_at GROUP BY ALL
  ) GROUP BY ALL"""


RATINGS_WITH_HISTORY = f"""
WITH r AS (
  SELECT userId, movieId, rated_at, max(rating) AS rating FROM ratings WHERE rating BETWEEN 0.5 AND 5.0 GROUP BY ALL
),
u AS ({_standing("userId", "movieId")}),
m AS ({_standing("movieId", "userId")})
SELECT r.*, coalesce(u.n, 0) AS user_ratings, u.mean AS user_mean, coalesce(m.n, 0) AS movie_ratings, m.mean AS movie_mean
FROM r LEFT JOIN u USING (userId, movieId, rated_at) LEFT JOIN m USING (userId, movieId, rated_at)
"""

SEARCH_TITLES = r"""
WITH words AS (SELECT movieId, title, regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+') AS w FROM movies),
sizes AS (SELECT count(*) AS n, avg(len(w)) AS mean FROM words),
postings AS (SELECT movieId, title, len(w) AS size, unnest(w) AS word FROM words),
counted AS (SELECT movieId, title, size, word, count(*) AS tf FROM postings GROUP BY ALL),
holding AS (SELECT word, count(*) AS df FROM counted GROUP BY word),
asked AS (
  SELECT query_title, unnest(list_distinct(regexp_extract_all(lower(query_title), '[\p{L}\p{M}\p{N}]+'))) AS word
  FROM (SELECT DISTINCT title AS query_title FROM rec_requests WHERE kind = 'similar' AND title IS NOT NULL)
),
scored AS (
  SELECT query_title, movieId, title,
         sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean))) AS score
  FROM asked JOIN counted USING (word) JOIN holding USING (word), sizes GROUP BY ALL
)
SELECT query_title, row_number() OVER (PARTITION BY query_title ORDER BY round(score, 6) DESC, movieId) AS rank, movieId, title, score
FROM scored QUALIFY rank <= 15
"""

REQUEST_SESSIONS = """
WITH marked AS (
  SELECT user_id, requested_at,
         coalesce(requested_at - lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at) > INTERVAL 30 MINUTE, TRUE) AS fresh
  FROM rec_requests WHERE user_id IS NOT NULL
),
numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY user_id ORDER BY requested_at ROWS UNBOUNDED PRECEDING) AS number FROM marked
)
SELECT user_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests
FROM numbered GROUP BY user_id, number
"""
