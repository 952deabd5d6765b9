"""Common table expressions shared by the DuckDB reference queries.

The reference SQL is deliberately naive, using full self-joins with no optimisation for scale, so
that it is an independent check of the Spark plans.
"""

PAIRS_CTE = """
pairs AS (
    SELECT DISTINCT user_id, movie_id FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)"""

VALID_RATING_FILTER = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"
)

RATINGS = f"""
ratings AS (
    SELECT user_id, movie_id, max(rating) AS rating FROM movie_ratings WHERE {VALID_RATING_FILTER} GROUP BY ALL
)"""

# Requires `ratings` and `requests`. Builds the training set and its user and movie aggregates,
# then joins each request to its means and true rating.
SPLIT_CTES = """
train AS (SELECT * FROM ratings ANTI JOIN requests USING (user_id, movie_id)),
users AS (SELECT user_id, count(*) AS n_user, sum(rating) AS total_user FROM train GROUP BY ALL),
movies AS (
    SELECT movie_id, count(*) AS n_movie, sum(rating) AS total_movie FROM train GROUP BY ALL
),
asked AS (
    SELECT *, total_user / n_user AS user_mean, total_movie / n_movie AS movie_mean,
           (total_user + total_movie) / (n_user + n_movie) AS pooled_mean,
           CASE WHEN n_user IS NULL THEN 'cold_user' WHEN n_movie IS NULL THEN 'cold_item'
                ELSE 'warm' END AS status
    FROM requests LEFT JOIN ratings USING (user_id, movie_id)
    LEFT JOIN users USING (user_id) LEFT JOIN movies USING (movie_id)
)"""

HOLDOUT_CTES = f"""{RATINGS},
requests AS (
    SELECT DISTINCT user_id, movie_id FROM test_pairs
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),{SPLIT_CTES}"""

_TAIL_REQUESTS_TEMPLATE = """
counted AS (
    SELECT *, count(*) OVER (PARTITION BY {by}) AS n_own,
           count(*) OVER (PARTITION BY {other}) AS n_other
    FROM ratings
),
requests AS (
    SELECT user_id, movie_id FROM counted WHERE n_own > 2 AND n_other > 1
    QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY n_other, {other}) = 1
)"""

NICHE_HOLDOUT_CTES = f"{RATINGS},{_TAIL_REQUESTS_TEMPLATE.format(by='user_id', other='movie_id')},{SPLIT_CTES}"
CASUAL_HOLDOUT_CTES = f"{RATINGS},{_TAIL_REQUESTS_TEMPLATE.format(by='movie_id', other='user_id')},{SPLIT_CTES}"

WEIGHT_EXPR = """CASE WHEN min(x.rating) < max(x.rating) AND min(y.rating) < max(y.rating)
                THEN round(corr(x.rating, y.rating), 9) ELSE 0 END"""

# Requires `train`. Computes Pearson weights for all overlapping pairs, in both directions.
MOVIE_WEIGHTS_CTE = f"""
weights AS (
    SELECT x.movie_id, y.movie_id AS neighbour_id, count(*) AS n_common,
           avg(x.rating) AS own_mean, avg(y.rating) AS neighbour_mean, {WEIGHT_EXPR} AS weight
    FROM train x JOIN train y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY 1, 2
)"""

USER_WEIGHTS_CTE = f"""
weights AS (
    SELECT x.user_id, y.user_id AS neighbour_id, count(*) AS n_common,
           avg(x.rating) AS own_mean, avg(y.rating) AS neighbour_mean, {WEIGHT_EXPR} AS weight
    FROM train x JOIN train y ON x.movie_id = y.movie_id AND x.user_id <> y.user_id GROUP BY 1, 2
)"""

# Aggregate expressions over the `error` column.
RMSE_EXPR = "sqrt(avg(error * error))"
ERROR_COUNTS_EXPR = """[
    count(*) FILTER (floor(round(abs(error), 9)) = 0),
    count(*) FILTER (floor(round(abs(error), 9)) = 1),
    count(*) FILTER (floor(round(abs(error), 9)) = 2),
    count(*) FILTER (floor(round(abs(error), 9)) = 3),
    count(*) FILTER (floor(round(abs(error), 9)) >= 4)]"""

PARSED_LINES_CTES = r"""
all_lines AS (
    SELECT 'rating_lines' AS input_name, * FROM rating_lines
    UNION ALL SELECT 'test_lines', * FROM test_lines
),
split_lines AS (
    SELECT *,
           line_text = max(line_text) FILTER (line_no = 1)
                       OVER (PARTITION BY input_name, file_name) AS is_header,
           [regexp_replace(trim(field, ' '), '^"(.*)"$', '\1')
            FOR field IN string_split(line_text, ',')[1:3]] AS fields
    FROM all_lines
),
parsed AS (
    SELECT input_name, file_name, line_no, line_text,
           if(regexp_full_match(fields[1], '[+-]?[0-9]+'),
              try_cast(fields[1] AS BIGINT), NULL) AS user_id,
           if(regexp_full_match(fields[2], '[+-]?[0-9]+'),
              try_cast(fields[2] AS BIGINT), NULL) AS movie_id,
           if(regexp_full_match(fields[3], '[0-9.eE+-]+'),
              try_cast(fields[3] AS DOUBLE), NULL) AS rating,
           CASE WHEN is_header THEN 'header'
                WHEN user_id IS NULL THEN 'bad_user'
                WHEN movie_id IS NULL THEN 'bad_movie'
                WHEN input_name = 'test_lines' OR isfinite(rating) THEN 'accepted'
                ELSE 'bad_rating' END AS status
    FROM split_lines
)"""
