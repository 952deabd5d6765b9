"""DuckDB reference SQL for the ``neighbourhood`` queries."""

from corate.queries.inputs_sql import (
    CASUAL_HOLDOUT_CTES,
    HOLDOUT_CTES,
    MOVIE_WEIGHTS_CTE,
    NICHE_HOLDOUT_CTES,
    RATINGS,
    USER_WEIGHTS_CTE,
)

# Requires the holdout split CTEs. Ranks each request's neighbours by weight, excluding zeros.
MOVIE_NEIGHBOURS_CTES = f"""{MOVIE_WEIGHTS_CTE},
neighbours AS (
    SELECT q.user_id, q.movie_id, w.neighbour_id, w.weight, t.rating AS neighbour_rating,
           w.n_common / (a.n_movie + b.n_movie - w.n_common) AS jaccard,
           row_number() OVER (PARTITION BY q.user_id, q.movie_id
                              ORDER BY w.weight DESC, w.neighbour_id)::INT AS place
    FROM requests q JOIN train t ON t.user_id = q.user_id
    JOIN weights w ON w.movie_id = q.movie_id AND w.neighbour_id = t.movie_id AND w.weight <> 0
    JOIN movies a ON a.movie_id = w.movie_id JOIN movies b ON b.movie_id = w.neighbour_id
)"""

USER_NEIGHBOURS_CTES = f"""{USER_WEIGHTS_CTE},
neighbours AS (
    SELECT q.user_id, q.movie_id, w.weight, t.rating - w.neighbour_mean AS deviation,
           w.neighbour_id, t.rating AS neighbour_rating,
           row_number() OVER (PARTITION BY q.user_id, q.movie_id
                              ORDER BY w.weight DESC, w.neighbour_id) AS place
    FROM requests q JOIN train t ON t.movie_id = q.movie_id
    JOIN weights w ON w.user_id = q.user_id AND w.neighbour_id = t.user_id AND w.weight <> 0
)"""

WEIGHTED_RATING_EXPR = """if(abs(sum(weight * neighbour_rating)) > 1e-7,
              sum(weight * neighbour_rating) / sum(abs(weight)), NULL)"""

# Requires `chosen` (the selected neighbours) and `asked`. Produces one prediction per request.
ITEM_PREDICTIONS_CTES = f"""
votes AS (SELECT user_id, movie_id, {WEIGHTED_RATING_EXPR} AS vote FROM chosen GROUP BY 1, 2),
predictions AS (
    SELECT *,
           if(status = 'warm', least(5, greatest(1, coalesce(vote, pooled_mean))),
              user_mean) AS prediction,
           if(status = 'warm', if(vote IS NULL, 'pooled_mean', 'neighbours'), status) AS source
    FROM asked LEFT JOIN votes USING (user_id, movie_id)
)"""

USER_PREDICTIONS_CTES = """
shifts AS (
    SELECT user_id, movie_id, sum(weight * deviation) / sum(abs(weight)) AS shift
    FROM chosen GROUP BY 1, 2
),
predictions AS (
    SELECT *,
           if(status = 'warm', least(5, greatest(1, user_mean + coalesce(shift, 0))),
              user_mean) AS prediction,
           if(status = 'warm', if(shift IS NULL, 'user_mean', 'neighbours'), status) AS source
    FROM asked LEFT JOIN shifts USING (user_id, movie_id)
)"""

_ALL_RATINGS_CTES = f"{RATINGS}, train AS (SELECT * FROM ratings)"

MOVIE_CO_RATING_SUMS = f"""
WITH {RATINGS}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
       sum(a.rating) AS sum_a, sum(b.rating) AS sum_b, sum(a.rating * a.rating) AS sum_aa,
       sum(b.rating * b.rating) AS sum_bb, sum(a.rating * b.rating) AS sum_ab
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
"""

MOVIE_PEARSON_WEIGHTS = f"""
WITH {_ALL_RATINGS_CTES},{MOVIE_WEIGHTS_CTE}
SELECT movie_id AS movie_a, neighbour_id AS movie_b, n_common, own_mean AS mean_a,
       neighbour_mean AS mean_b, weight
FROM weights WHERE movie_id < neighbour_id AND n_common >= 2
"""

USER_PEARSON_WEIGHTS = f"""
WITH {_ALL_RATINGS_CTES},{USER_WEIGHTS_CTE}
SELECT user_id AS user_a, neighbour_id AS user_b, n_common, own_mean AS mean_a,
       neighbour_mean AS mean_b, weight
FROM weights WHERE user_id < neighbour_id AND n_common >= 2
"""

REQUEST_TOP_NEIGHBOURS = f"""
WITH {HOLDOUT_CTES},{MOVIE_NEIGHBOURS_CTES}
SELECT user_id, movie_id, place, neighbour_id, weight, neighbour_rating
FROM neighbours WHERE place <= 20
"""

REQUEST_SIMILAR_NEIGHBOURS = f"""
WITH {HOLDOUT_CTES},{MOVIE_NEIGHBOURS_CTES}
SELECT user_id, movie_id, neighbour_id, jaccard, weight, neighbour_rating
FROM neighbours WHERE jaccard >= 0.5
"""

ITEM_CF_PREDICTIONS = f"""
WITH {HOLDOUT_CTES},{MOVIE_NEIGHBOURS_CTES},
chosen AS (SELECT * FROM neighbours WHERE place <= 20),{ITEM_PREDICTIONS_CTES}
SELECT user_id, movie_id, prediction, source FROM predictions
"""

ITEM_CF_FROM_STORED_PAIRS = f"""
WITH {HOLDOUT_CTES},{MOVIE_NEIGHBOURS_CTES},
chosen AS (SELECT * FROM neighbours WHERE jaccard >= 0.5),{ITEM_PREDICTIONS_CTES}
SELECT user_id, movie_id, prediction, source FROM predictions
"""

USER_CF_PREDICTIONS = f"""
WITH {HOLDOUT_CTES},{USER_NEIGHBOURS_CTES}, chosen AS (SELECT * FROM neighbours),{USER_PREDICTIONS_CTES}
SELECT user_id, movie_id, prediction, source FROM predictions
"""

USER_CF_NEAREST_NEIGHBOURS = f"""
WITH {HOLDOUT_CTES},{USER_NEIGHBOURS_CTES},
chosen AS (SELECT * FROM neighbours WHERE place <= 20),{USER_PREDICTIONS_CTES}
SELECT user_id, movie_id, prediction, source FROM predictions
"""

NICHE_MOVIE_PREDICTIONS = f"""
WITH {NICHE_HOLDOUT_CTES},{USER_NEIGHBOURS_CTES}, chosen AS (SELECT * FROM neighbours),{USER_PREDICTIONS_CTES}
SELECT user_id, movie_id, rating, prediction, source FROM predictions
"""

NICHE_MOVIE_NEIGHBOURS = f"""
WITH {NICHE_HOLDOUT_CTES},{USER_NEIGHBOURS_CTES}
SELECT user_id, movie_id, place, neighbour_id, weight, neighbour_rating
FROM neighbours WHERE place <= 20
"""

CASUAL_VIEWER_PREDICTIONS = f"""
WITH {CASUAL_HOLDOUT_CTES},{MOVIE_NEIGHBOURS_CTES},
chosen AS (SELECT * FROM neighbours WHERE place <= 20),{ITEM_PREDICTIONS_CTES}
SELECT user_id, movie_id, rating, prediction, source FROM predictions
"""

POOLED_MEAN_PREDICTIONS = f"""
WITH {HOLDOUT_CTES}
SELECT user_id, movie_id,
       if(status = 'warm', least(5, greatest(1, pooled_mean)), user_mean) AS prediction,
       if(status = 'warm', 'pooled_mean', status) AS source
FROM asked
"""

COLD_USER_RECOMMENDATIONS = f"""
WITH {HOLDOUT_CTES},
served AS (SELECT DISTINCT user_id FROM asked WHERE coalesce(n_user, 0) < 2),
unseen AS (SELECT * FROM served JOIN movies ON true ANTI JOIN train USING (user_id, movie_id))
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY n_movie DESC, movie_id)::INT AS place,
       movie_id, n_movie AS n_raters
FROM unseen QUALIFY place <= 10
"""

_TOP_TEN_UNSEEN_SQL = """
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS place,
       movie_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id) QUALIFY place <= 10
"""

ITEM_CF_RECOMMENDATIONS = f"""
WITH {_ALL_RATINGS_CTES},{MOVIE_WEIGHTS_CTE},
lists AS (
    SELECT * FROM weights WHERE weight > 0
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY weight DESC, neighbour_id) <= 20
),
scores AS (
    SELECT user_id, neighbour_id AS movie_id,
           round(least(5, greatest(1, sum(weight * rating) / sum(weight))), 9) AS score
    FROM ratings JOIN lists USING (movie_id) GROUP BY user_id, neighbour_id
){_TOP_TEN_UNSEEN_SQL}"""

USER_CF_RECOMMENDATIONS = f"""
WITH {_ALL_RATINGS_CTES},{USER_WEIGHTS_CTE},
lists AS (
    SELECT * FROM weights WHERE weight > 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, neighbour_id) <= 20
),
shifts AS (
    SELECT l.user_id, movie_id, sum(weight * (rating - neighbour_mean)) / sum(weight) AS shift
    FROM lists l JOIN ratings r ON r.user_id = l.neighbour_id GROUP BY 1, 2
),
scores AS (
    SELECT user_id, movie_id, round(least(5, greatest(1, user_mean + shift)), 9) AS score
    FROM shifts
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM ratings GROUP BY 1) USING (user_id)
){_TOP_TEN_UNSEEN_SQL}"""
