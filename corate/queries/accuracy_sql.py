"""DuckDB SQL reference implementations of the ``accuracy`` queries."""

from corate.queries.inputs_sql import (
    ERROR_COUNTS_EXPR,
    HOLDOUT_CTES,
    RATINGS,
    RMSE_EXPR,
    VALID_RATING_FILTER,
)
from corate.queries.neighbourhood_sql import (
    ITEM_CF_PREDICTIONS,
    MOVIE_NEIGHBOURS_CTES,
    USER_CF_PREDICTIONS,
    USER_NEIGHBOURS_CTES,
    USER_PREDICTIONS_CTES,
    WEIGHTED_RATING_EXPR,
)
from corate.queries.similarity_sql import MOVIE_SCORES_CTES

_WARM_CTES = f"{HOLDOUT_CTES}, warm AS (SELECT * FROM asked WHERE status = 'warm' AND rating IS NOT NULL)"

BASELINE_ERROR_REPORT = f"""
WITH {_WARM_CTES},
methods(method) AS (VALUES ('global_mean'), ('user_mean'), ('movie_mean'), ('pooled_mean')),
errors AS (
    SELECT method, rating - CASE method
               WHEN 'user_mean' THEN user_mean WHEN 'movie_mean' THEN movie_mean
               WHEN 'pooled_mean' THEN pooled_mean ELSE (SELECT avg(rating) FROM train)
           END AS error
    FROM methods LEFT JOIN warm ON true
)
SELECT method, count(error) AS n, avg(error * error) AS mse, {RMSE_EXPR} AS rmse,
       {ERROR_COUNTS_EXPR} AS error_counts
FROM errors GROUP BY method
"""

POOLED_MEAN_ABSOLUTE_ERRORS = f"""
WITH {_WARM_CTES}
SELECT abs(rating - least(5, greatest(1, pooled_mean))) AS abs_error FROM warm ORDER BY abs_error
"""

ERRORS_BY_PREDICTION_SOURCE = f"""
WITH {RATINGS},
answers AS (
    SELECT 'user_cf' AS method, * FROM ({USER_CF_PREDICTIONS})
    UNION ALL SELECT 'item_cf', * FROM ({ITEM_CF_PREDICTIONS})
),
errors AS (
    SELECT *, prediction - rating AS error FROM answers JOIN ratings USING (user_id, movie_id)
)
SELECT method, source, count(*) AS n, avg(error * error) AS mse, {RMSE_EXPR} AS rmse,
       {ERROR_COUNTS_EXPR} AS error_counts
FROM errors WHERE error IS NOT NULL GROUP BY method, source
"""

# Computes one row of metrics per setting from the ``settings`` and ``chosen`` (neighbours) CTEs.
_SWEEP_SQL = f"""
votes AS (SELECT setting, user_id, movie_id, {WEIGHTED_RATING_EXPR} AS vote FROM chosen GROUP BY 1, 2, 3),
errors AS (
    SELECT setting, vote, rating - least(5, greatest(1, coalesce(vote, pooled_mean))) AS error
    FROM settings LEFT JOIN warm ON true LEFT JOIN votes USING (setting, user_id, movie_id)
),
sweep AS (
    SELECT setting, count(error) AS n, count(error) - count(vote) AS n_fallback, {RMSE_EXPR} AS rmse
    FROM errors GROUP BY setting
)"""

ITEM_CF_NEIGHBOUR_SWEEP = f"""
WITH {_WARM_CTES},{MOVIE_NEIGHBOURS_CTES},
settings(setting) AS (VALUES (1), (5), (10), (20), (50)),
chosen AS (SELECT * FROM neighbours JOIN settings ON place <= setting),{_SWEEP_SQL}
SELECT setting AS k, n, n_fallback, rmse FROM sweep
"""

ITEM_CF_THRESHOLD_SWEEP = f"""
WITH {_WARM_CTES},{MOVIE_NEIGHBOURS_CTES},
settings(setting) AS (VALUES (10), (30), (50), (70), (90)),
chosen AS (SELECT * FROM neighbours JOIN settings ON jaccard >= setting / 100),{_SWEEP_SQL}
SELECT setting AS threshold_pct, n, n_fallback, rmse FROM sweep
"""

USER_CF_ERROR_BY_ACTIVITY = f"""
WITH {HOLDOUT_CTES},{USER_NEIGHBOURS_CTES}, chosen AS (SELECT * FROM neighbours),{USER_PREDICTIONS_CTES}
SELECT pow(2, floor(log2(n_user)))::BIGINT AS min_ratings, count(*) AS n,
       sqrt(avg(pow(rating - prediction, 2))) AS rmse,
       sqrt(avg(pow(rating - user_mean, 2))) AS baseline_rmse
FROM predictions WHERE status = 'warm' AND rating IS NOT NULL GROUP BY 1
"""

MONTHLY_BACKTEST = f"""
WITH firsts AS (
    SELECT *, date_trunc('month', timezone('UTC', rated_at))::DATE AS month_start
    FROM movie_ratings WHERE {VALID_RATING_FILTER} AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at, rating DESC) = 1
),
history AS (
    SELECT month_start, rating, count(*) OVER by_user AS n_user, count(*) OVER by_movie AS n_movie,
           sum(rating) OVER by_user + sum(rating) OVER by_movie AS total
    FROM firsts
    WINDOW by_user AS (PARTITION BY user_id ORDER BY month_start
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
           by_movie AS (PARTITION BY movie_id ORDER BY month_start
                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
errors AS (
    SELECT *, if(total IS NULL, NULL,
                 rating - least(5, greatest(1, total / (n_user + n_movie)))) AS error
    FROM history
)
SELECT month_start, count(*) FILTER (n_user = 0) AS n_cold_user,
       count(*) FILTER (n_user > 0 AND n_movie = 0) AS n_cold_item,
       count(error) AS n_warm, {RMSE_EXPR} AS rmse
FROM errors GROUP BY month_start
"""

RECOMMENDATION_HIT_RATE = f"""
WITH watched AS (
    SELECT DISTINCT user_id, movie_id FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
pairs AS (SELECT * FROM watched ANTI JOIN test_pairs USING (user_id, movie_id)),{MOVIE_SCORES_CTES},
held AS (
    SELECT *, true AS is_held
    FROM watched SEMI JOIN test_pairs USING (user_id, movie_id) SEMI JOIN pairs USING (user_id)
),
lists AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY movie_a ORDER BY jaccard DESC, movie_b) <= 20
),
candidates AS (
    SELECT user_id, movie_b AS movie_id, round(sum(jaccard), 9) AS score
    FROM pairs JOIN lists ON movie_id = movie_a SEMI JOIN held USING (user_id)
    GROUP BY user_id, movie_b
),
ranked AS (
    SELECT is_held, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
    FROM candidates ANTI JOIN pairs USING (user_id, movie_id)
    LEFT JOIN held USING (user_id, movie_id)
),
counts AS (
    SELECT k, (SELECT count(DISTINCT user_id) FROM held) AS n_users, count(place) AS n_recommended,
           (SELECT count(*) FROM held) AS n_held_out, count(is_held) AS n_hits
    FROM (VALUES (1), (5), (10)) cuts(k) LEFT JOIN ranked ON place <= k GROUP BY k
)
SELECT *, n_hits / nullif(n_recommended, 0) AS precision_at_k,
       n_hits / nullif(n_held_out, 0) AS recall_at_k
FROM counts
"""
