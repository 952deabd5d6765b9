"""DuckDB reference SQL for the ``updates`` queries, written as full recomputations."""

from corate.queries.inputs_sql import (
    ERROR_COUNTS_EXPR,
    RATINGS,
    RMSE_EXPR,
    VALID_RATING_FILTER,
    WEIGHT_EXPR,
)
from corate.queries.neighbourhood_sql import ITEM_CF_PREDICTIONS

_ORDER_BY_LATEST = "ORDER BY rated_at DESC NULLS LAST, rating DESC"

# Snapshots before ('old') and after ('new') applying the feed, with the latest rating per pair.
_STATES_CTES = f"""
state_rows AS (
    SELECT 'old' AS state, * FROM movie_ratings
    UNION ALL SELECT 'new', * FROM movie_ratings
    UNION ALL SELECT 'new', user_id, movie_id, rating, rated_at FROM rating_feed
),
latest AS (
    SELECT * FROM state_rows WHERE {VALID_RATING_FILTER}
    QUALIFY row_number() OVER (PARTITION BY state, user_id, movie_id {_ORDER_BY_LATEST}) = 1
)"""

_EVENTS_CTE = (
    f"feed AS (SELECT DISTINCT * FROM rating_feed WHERE {VALID_RATING_FILTER})"
)

MERGED_RATINGS = f"""
WITH {_STATES_CTES}
SELECT n.user_id, n.movie_id, n.rating, n.rated_at,
       CASE WHEN o.rating IS NULL THEN 'inserted'
            WHEN o.rating = n.rating AND o.rated_at IS NOT DISTINCT FROM n.rated_at THEN 'kept'
            ELSE 'updated' END AS outcome
FROM latest n
LEFT JOIN latest o ON o.state = 'old' AND o.user_id = n.user_id AND o.movie_id = n.movie_id
WHERE n.state = 'new'
"""

REFRESHED_MOVIE_WEIGHTS = f"""
WITH {_STATES_CTES},
weights AS (
    SELECT state, x.movie_id AS movie_a, y.movie_id AS movie_b, count(*) AS n, {WEIGHT_EXPR} AS w
    FROM latest x JOIN latest y USING (state, user_id) WHERE x.movie_id < y.movie_id
    GROUP BY 1, 2, 3
)
SELECT movie_a, movie_b, max(n) AS n_common,
       coalesce(max(w) FILTER (state = 'old'), 0) AS old_weight,
       max(w) FILTER (state = 'new') AS weight
FROM weights GROUP BY 1, 2 HAVING n_common >= 2
"""

REFRESHED_SIMILAR_MOVIES = f"""
WITH {_STATES_CTES},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY state, movie_id) AS n
    FROM (SELECT DISTINCT state, user_id, movie_id FROM state_rows
          WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
),
scores AS (
    SELECT state, a.movie_id AS movie_a, b.movie_id AS movie_b,
           count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (state, user_id) WHERE a.movie_id < b.movie_id
    GROUP BY state, a.movie_id, b.movie_id, a.n, b.n
)
SELECT movie_a, movie_b, coalesce(max(jaccard) FILTER (state = 'old'), 0) AS old_jaccard,
       max(jaccard) FILTER (state = 'new') AS new_jaccard,
       if(old_jaccard < 0.5, 'added', if(new_jaccard < 0.5, 'removed', 'kept')) AS status
FROM scores GROUP BY 1, 2 HAVING max(jaccard) >= 0.5
"""

CURRENT_RATINGS = f"""
WITH {_EVENTS_CTE}
SELECT user_id, movie_id, rating, rated_at,
       count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM feed QUALIFY row_number() OVER (PARTITION BY user_id, movie_id {_ORDER_BY_LATEST}) = 1
"""

CURRENT_MEANS = f"""
WITH {_STATES_CTES}
SELECT 'user' AS kind, user_id AS id, count(*) AS n, avg(rating) AS mean
FROM latest WHERE state = 'new' GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*), avg(rating) FROM latest WHERE state = 'new' GROUP BY movie_id
"""

DAILY_MOVIE_ACTIVITY = f"""
WITH {_EVENTS_CTE},
timed AS (
    SELECT *, received_at > rated_at + INTERVAL 24 HOUR AS is_late
    FROM feed WHERE rated_at IS NOT NULL
)
SELECT movie_id, timezone('UTC', rated_at)::DATE AS rating_day,
       count(*) FILTER (NOT is_late) AS n_ratings, avg(rating) FILTER (NOT is_late) AS mean_rating,
       count(*) FILTER (is_late) AS n_late
FROM timed GROUP BY 1, 2
"""

SCORED_REQUESTS = f"SELECT user_id, movie_id, prediction FROM ({ITEM_CF_PREDICTIONS})"

DAILY_ERRORS = f"""
WITH {RATINGS}, {_EVENTS_CTE},
users AS (SELECT user_id, count(*) AS n, sum(rating) AS total FROM ratings GROUP BY 1),
movies AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM ratings GROUP BY 1),
errors AS (
    SELECT timezone('UTC', received_at)::DATE AS received_day,
           (u.total + m.total) / (u.n + m.n) AS pooled_mean,
           if(pooled_mean IS NULL, NULL, rating - least(5, greatest(1, pooled_mean))) AS error
    FROM feed ANTI JOIN ratings USING (user_id, movie_id)
    LEFT JOIN users u USING (user_id) LEFT JOIN movies m USING (movie_id)
)
SELECT received_day, count(*) - count(error) AS n_cold, count(error) AS n_scored, {RMSE_EXPR} AS rmse,
       {ERROR_COUNTS_EXPR} AS error_counts
FROM errors GROUP BY received_day
"""
