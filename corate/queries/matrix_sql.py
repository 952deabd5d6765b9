"""DuckDB reference SQL for the ``matrix`` queries."""

from corate.queries.inputs_sql import (
    HOLDOUT_CTES,
    PAIRS_CTE,
    PARSED_LINES_CTES,
    RATINGS,
    VALID_RATING_FILTER,
)

REJECTED_CSV_LINES = f"""
WITH {PARSED_LINES_CTES}
SELECT input_name, file_name, line_no, status AS reason, line_text
FROM parsed WHERE status LIKE 'bad%'
"""

RATINGS_QUALITY_REPORT = f"""
WITH usable AS (SELECT * FROM movie_ratings WHERE {VALID_RATING_FILTER}),
per_pair AS (SELECT count(DISTINCT rating) AS n FROM usable GROUP BY user_id, movie_id)
SELECT count(*) AS n_rows,
       count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS n_missing_id,
       count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS n_missing_rating,
       count(*) FILTER (isfinite(rating) AND NOT (
           rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))) AS n_off_scale,
       (SELECT count(*) FROM usable) AS n_usable,
       (SELECT count(*) FROM usable)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM usable)) AS n_copies,
       (SELECT count(*) FROM per_pair) AS n_pairs,
       (SELECT count(*) FROM per_pair WHERE n > 1) AS n_conflicting_pairs
FROM movie_ratings
"""

HOLDOUT_SPLIT = f"""
WITH {HOLDOUT_CTES}
SELECT *, 'train' AS subset FROM train
UNION ALL SELECT *, 'truth' FROM ratings SEMI JOIN requests USING (user_id, movie_id)
"""

REQUEST_COLD_START_STATUS = f"""
WITH {HOLDOUT_CTES}
SELECT user_id, movie_id, coalesce(n_user, 0) AS n_user, coalesce(n_movie, 0) AS n_movie,
       status, rating
FROM asked
"""

_SIZE_AGGREGATES = """count(*) AS n_pairs, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, n_pairs / nullif(n_users * n_movies, 0) AS density"""

MATRIX_STATS = f"""
WITH {HOLDOUT_CTES}
SELECT 'all' AS subset, {_SIZE_AGGREGATES} FROM ratings
UNION ALL SELECT 'train', {_SIZE_AGGREGATES} FROM train
UNION ALL SELECT 'truth', {_SIZE_AGGREGATES} FROM ratings SEMI JOIN requests USING (user_id, movie_id)
UNION ALL SELECT 'requests', {_SIZE_AGGREGATES} FROM requests
"""

_DEGREES_CTES = f"""{PAIRS_CTE},
degrees AS (
    SELECT 'user' AS kind, user_id AS id, count(*) AS d FROM pairs GROUP BY user_id
    UNION ALL SELECT 'movie', movie_id, count(*) FROM pairs GROUP BY movie_id
)"""

ACTIVITY_HISTOGRAM = f"""
WITH {_DEGREES_CTES}
SELECT kind, pow(2, floor(log2(d)))::BIGINT AS min_degree, count(*) AS n_ids,
       sum(d)::BIGINT AS n_ratings, max(d) AS max_degree,
       sum(d * (d - 1) // 2)::BIGINT AS n_co_ratings
FROM degrees GROUP BY 1, 2
"""

DENSE_ID_INDEX = f"""
WITH {_DEGREES_CTES}
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx FROM degrees
"""

MOVIE_RATER_LISTS = f"""
WITH {PAIRS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY user_id) - 1 AS place,
           count(*) OVER (PARTITION BY movie_id) AS n_raters
    FROM pairs
)
SELECT movie_id, (place // 1000)::INT AS block_no, list(user_id ORDER BY user_id) AS user_ids,
       n_raters
FROM numbered GROUP BY ALL
"""

USER_RATING_VECTORS = f"""
WITH {RATINGS}
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids,
       list(rating ORDER BY movie_id) AS ratings
FROM ratings GROUP BY user_id
"""

RATING_MEANS = f"""
WITH {HOLDOUT_CTES}
SELECT 'user' AS kind, user_id AS id, n_user AS n, total_user AS total, total / n AS mean
FROM users
UNION ALL SELECT 'movie', movie_id, n_movie, total_movie, total_movie / n_movie FROM movies
"""

EXACT_MATRIX_GROWTH = """
WITH dated AS (
    SELECT user_id, movie_id, date_trunc('month', timezone('UTC', rated_at))::DATE AS month
    FROM movie_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
)
SELECT month_start, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT (user_id, movie_id)) AS n_pairs
FROM (SELECT DISTINCT month AS month_start FROM dated) JOIN dated ON month <= month_start
GROUP BY month_start
"""
