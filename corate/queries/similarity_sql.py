"""DuckDB reference SQL for the ``similarity`` queries."""

from corate.queries.inputs_sql import PAIRS_CTE

# Requires `pairs`. Computes Jaccard similarity for all overlapping movie pairs, in both directions.
MOVIE_SCORES_CTES = """
sizes AS (SELECT movie_id, count(*) AS n FROM pairs GROUP BY movie_id),
sized AS (SELECT * FROM pairs JOIN sizes USING (movie_id)),
scores AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.n AS n_a, b.n AS n_b,
           count(*) AS n_common, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2, 3, 4
),
alike AS (SELECT * FROM scores WHERE movie_a < movie_b AND jaccard >= 0.5)"""

_CYCLIC_HASH_CTES = f"""{PAIRS_CTE},{MOVIE_SCORES_CTES},
numbered AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS m, count(*) OVER () AS n_users
    FROM (SELECT DISTINCT user_id FROM pairs)
),
minima AS (
    SELECT step, movie_id, k, min((step * k + 23 * m) % n_users) AS least_hash
    FROM pairs JOIN numbered USING (user_id), range(60) hashes(k), (VALUES (7), (37)) steps(step)
    GROUP BY ALL
),
buckets AS (
    SELECT step, movie_id, (k // 3)::INT AS band, list(least_hash ORDER BY k) AS bucket
    FROM minima GROUP BY ALL
),
candidates AS (
    SELECT DISTINCT step, a.movie_id AS movie_a, b.movie_id AS movie_b
    FROM buckets a JOIN buckets b USING (step, band, bucket) WHERE a.movie_id < b.movie_id
)"""

SIMILAR_MOVIES_EXACT = f"WITH {PAIRS_CTE},{MOVIE_SCORES_CTES} SELECT * FROM alike"

SIMILAR_MOVIES_CYCLIC_HASH = f"""
WITH {_CYCLIC_HASH_CTES}
SELECT movie_a, movie_b, jaccard FROM alike JOIN candidates USING (movie_a, movie_b) WHERE step = 7
"""

SIMILAR_USERS = f"""
WITH {PAIRS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM pairs)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING n_common >= 2 AND jaccard >= 0.5
"""

TOP_SIMILAR_MOVIES = f"""
WITH {PAIRS_CTE},{MOVIE_SCORES_CTES}
SELECT movie_a AS movie_id,
       row_number() OVER (PARTITION BY movie_a ORDER BY jaccard DESC, movie_b)::INT AS place,
       movie_b AS similar_movie_id, jaccard
FROM scores QUALIFY place <= 10
"""

JACCARD_THRESHOLD_PROFILE = f"""
WITH {PAIRS_CTE},{MOVIE_SCORES_CTES}
SELECT pct::INT AS threshold_pct, count(movie_a) // 2 AS n_pairs,
       count(DISTINCT movie_a) AS n_movies
FROM range(0, 101, 10) thresholds(pct)
LEFT JOIN scores ON 100 * n_common >= pct * (n_a + n_b - n_common)
GROUP BY pct
"""

IDENTICAL_AUDIENCE_GROUPS = f"""
WITH {PAIRS_CTE},
audiences AS (SELECT movie_id, list(user_id ORDER BY user_id) AS raters FROM pairs GROUP BY ALL)
SELECT movie_id, min(movie_id) OVER same AS group_id, count(*) OVER same AS group_size,
       len(raters) AS n_raters
FROM audiences WINDOW same AS (PARTITION BY raters) QUALIFY group_size > 1
"""

SIMILAR_MOVIE_GROUPS = f"""
WITH RECURSIVE {PAIRS_CTE},{MOVIE_SCORES_CTES},
links AS (SELECT movie_a, movie_b FROM scores WHERE jaccard >= 0.5),
reach(movie_id, reached) AS (
    SELECT movie_a, movie_a FROM links
    UNION SELECT movie_id, movie_b FROM reach JOIN links ON reached = movie_a
)
SELECT movie_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY movie_id
"""

MINHASH_SIGNATURES = f"""
WITH {_CYCLIC_HASH_CTES}
SELECT movie_id, n AS n_raters, list(least_hash ORDER BY k) AS signature
FROM minima JOIN sizes USING (movie_id) WHERE step = 7 GROUP BY ALL
"""

LSH_BAND_INDEX = f"""
WITH {_CYCLIC_HASH_CTES}
SELECT movie_id, band, bucket, count(*) OVER (PARTITION BY band, bucket) AS bucket_size
FROM buckets WHERE step = 7
"""

LSH_PAIR_QUALITY = f"""
WITH {_CYCLIC_HASH_CTES},
counts AS (
    SELECT step, count(movie_a) AS n_candidates, (SELECT count(*) FROM alike) AS n_true,
           count(jaccard) AS n_found
    FROM (VALUES (7), (37)) steps(step)
    LEFT JOIN candidates USING (step) LEFT JOIN alike USING (movie_a, movie_b)
    GROUP BY step
)
SELECT *, n_found / nullif(n_candidates, 0) AS candidate_precision,
       n_found / nullif(n_true, 0) AS recall
FROM counts
"""
