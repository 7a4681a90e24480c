"""DuckDB queries for the neighbourhood models and their predictions."""

from starsift.plans.common_sql import IS_HOLDOUT, ratings
from starsift.plans.loading_sql import FEED_LINES, USER_AVERAGES_LOAD


def _correlations_sql(table: str, id_col: str, join_key: str) -> str:
    return f"""(
    SELECT a.{id_col} AS id1, b.{id_col} AS id2, count(*) AS n_common, avg(a.stars) AS mean1, avg(b.stars) AS mean2,
           CASE WHEN min(a.stars) = max(a.stars) OR min(b.stars) = max(b.stars) THEN NULL
                WHEN count(*) * sum(a.stars * b.stars) = sum(a.stars) * sum(b.stars) THEN 0
                ELSE corr(a.stars, b.stars) END AS sim
    FROM {table} a JOIN {table} b ON a.{join_key} = b.{join_key} AND a.{id_col} <> b.{id_col}
    GROUP BY 1, 2 HAVING count(*) >= 3)"""


# Both models are symmetric: each pair appears as (id1, id2) and (id2, id1).
_MODELS = f"""item_model AS (
    SELECT id1, id2, sim FROM {_correlations_sql("ratings", "business_id", "user_id")} WHERE sim > 0),
activity AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY 1),
user_model AS (
    SELECT id1, id2, sim FROM {_correlations_sql("ratings", "user_id", "business_id")}
    JOIN activity a ON a.user_id = id1 JOIN activity b ON b.user_id = id2
    WHERE sim > 0 AND 101 * n_common >= a.n + b.n)"""

_PREDICTIONS = """history AS (SELECT DISTINCT user_id, business_id, stars FROM rated),
item_neighbours AS (
    SELECT r.user_id, r.business_id,
           row_number() OVER (PARTITION BY r.user_id, r.business_id ORDER BY round(sim, 9) DESC, id2, stars)::INT
               AS rank,
           id2 AS neighbour_id, stars AS neighbour_stars, sim
    FROM requests r JOIN item_model ON id1 = r.business_id
    JOIN history h ON h.user_id = r.user_id AND h.business_id = id2 QUALIFY rank <= 10),
item_based AS (
    SELECT user_id, business_id, sum(neighbour_stars * sim) / sum(sim) AS stars, count(*)::INT AS n_neighbours
    FROM item_neighbours GROUP BY ALL),
user_means AS (SELECT user_id, avg(stars) AS user_mean FROM rated GROUP BY 1),
means AS (SELECT user_id, coalesce(avg_stars, user_mean) AS mean FROM user_means LEFT JOIN averages USING (user_id)),
user_neighbours AS (
    SELECT r.user_id, r.business_id, (stars - mean) * sim AS deviation, sim
    FROM requests r JOIN user_model ON id1 = r.user_id
    JOIN history h ON h.user_id = id2 AND h.business_id = r.business_id JOIN means ON means.user_id = id2
    QUALIFY row_number() OVER (PARTITION BY r.user_id, r.business_id ORDER BY round(sim, 9) DESC, id2, stars) <= 10),
user_based AS (
    SELECT user_id, business_id, mean + sum(deviation) / sum(sim) AS stars
    FROM user_neighbours JOIN means USING (user_id) GROUP BY user_id, business_id, mean
    HAVING abs(sum(deviation)) >= 1e-12 AND abs(stars) >= 1e-12)"""

TEST_PREDICTIONS = f"""{ratings()}, {_MODELS}, averages AS ({USER_AVERAGES_LOAD}),
requests AS (SELECT DISTINCT * FROM test_pairs WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
{_PREDICTIONS}"""

_TRAINING_REVIEWS = f"(FROM reviews WHERE NOT {IS_HOLDOUT})"
_ITEM_VOTES = (
    "SELECT user_id, id2, stars * sim FROM ratings JOIN closest ON id1 = business_id"
)
_USER_VOTES = (
    "SELECT id1, business_id, stars * sim FROM closest JOIN ratings ON id2 = user_id"
)
_POPULAR_VOTES = "SELECT user_id, b.* FROM activity, (SELECT business_id, count(*) FROM ratings GROUP BY 1) b"


def _top_k_recommendations_sql(
    votes_sql: str, model_table: str = "item_model", source: str = "reviews"
) -> str:
    return f"""WITH {ratings(source)}, {_MODELS},
closest AS (FROM {model_table} QUALIFY row_number() OVER (PARTITION BY id1 ORDER BY round(sim, 9) DESC, id2) <= 10),
votes(user_id, business_id, vote) AS ({votes_sql})
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(sum(vote), 9) DESC, business_id)::INT AS rank,
       business_id, sum(vote) AS score
FROM votes ANTI JOIN ratings USING (user_id, business_id) GROUP BY user_id, business_id QUALIFY rank <= 5"""


BUSINESS_PEARSON_PAIRS = f"""WITH {ratings()}
SELECT id1 AS b1, id2 AS b2, n_common, mean1, mean2, sim AS pearson
FROM {_correlations_sql("ratings", "business_id", "user_id")} WHERE id1 < id2"""

ITEM_CF_TRAIN = f"WITH {ratings()}, {_MODELS} SELECT id1 AS b1, id2 AS b2, sim FROM item_model WHERE id1 < id2"

USER_CF_TRAIN_EXACT = f"WITH {ratings()}, {_MODELS} SELECT id1 AS u1, id2 AS u2, sim FROM user_model WHERE id1 < id2"

ITEM_CF_MODEL_REFRESH = f"""WITH {ratings()}, {_MODELS}, {FEED_LINES},
fresh AS (
    SELECT user_id, business_id, arg_max(stars, line_id) AS stars FROM feed_lines WHERE status = 'ok' GROUP BY ALL),
merged AS (
    SELECT user_id, business_id, coalesce(fresh.stars, ratings.stars) AS stars
    FROM ratings FULL JOIN fresh USING (user_id, business_id)),
retrained AS (FROM {_correlations_sql("merged", "business_id", "user_id")} WHERE sim > 0)
SELECT id1 AS b1, id2 AS b2,
       CASE WHEN item_model.sim IS NULL THEN 'added' WHEN retrained.sim IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       item_model.sim AS old_sim, retrained.sim AS new_sim
FROM item_model FULL JOIN retrained USING (id1, id2)
WHERE id1 < id2 AND coalesce(abs(old_sim - new_sim) > 1e-9, true)"""

ITEM_CF_NEIGHBOURS = f"WITH {TEST_PREDICTIONS} SELECT * FROM item_neighbours"

ITEM_CF_PREDICT = (
    f"WITH {TEST_PREDICTIONS} SELECT user_id, business_id, stars FROM item_based"
)

USER_CF_PREDICT = f"WITH {TEST_PREDICTIONS} SELECT * FROM user_based"

HYBRID_RATING_PREDICT = f"""WITH {TEST_PREDICTIONS},
business_means AS (SELECT business_id, avg(stars) AS business_mean FROM rated GROUP BY 1),
answers AS (
    SELECT user_id, business_id,
           coalesce(i.stars, u.stars, business_mean, user_mean, (SELECT avg(stars) FROM rated)) AS answer,
           CASE WHEN i.stars IS NOT NULL THEN 'item_based' WHEN u.stars IS NOT NULL THEN 'user_based'
                WHEN business_mean IS NOT NULL THEN 'business_mean' WHEN user_mean IS NOT NULL THEN 'user_mean'
                ELSE 'global_mean' END AS source
    FROM requests
    LEFT JOIN item_based i USING (user_id, business_id) LEFT JOIN user_based u USING (user_id, business_id)
    LEFT JOIN business_means USING (business_id) LEFT JOIN user_means USING (user_id))
SELECT user_id, business_id, CASE WHEN answer < 1 THEN 1 WHEN answer > 5 THEN 5 ELSE answer END AS stars, source
FROM answers"""

ITEM_CF_TOP_RECOMMENDATIONS = _top_k_recommendations_sql(_ITEM_VOTES, "item_model")

USER_CF_TOP_RECOMMENDATIONS = _top_k_recommendations_sql(_USER_VOTES, "user_model")

TOP_LIST_HOLDOUT_HITS = " UNION ALL ".join(
    f"""SELECT '{method}' AS method, count(DISTINCT user_id) AS n_users, count(*) AS n_recommended, count(hit) AS n_hits
FROM ({recommendations_sql})
LEFT JOIN (SELECT DISTINCT user_id, business_id, 1 AS hit FROM reviews WHERE {IS_HOLDOUT}) USING (user_id, business_id)"""
    for method, recommendations_sql in {
        "popular": _top_k_recommendations_sql(_POPULAR_VOTES, source=_TRAINING_REVIEWS),
        "item_based": _top_k_recommendations_sql(
            _ITEM_VOTES, "item_model", _TRAINING_REVIEWS
        ),
        "user_based": _top_k_recommendations_sql(
            _USER_VOTES, "user_model", _TRAINING_REVIEWS
        ),
    }.items()
)

CF_HOLDOUT_ERROR = f"""WITH {ratings(_TRAINING_REVIEWS)}, {_MODELS},
truth AS (WITH {ratings(f"(FROM reviews WHERE {IS_HOLDOUT})")} SELECT user_id, business_id, stars AS actual FROM ratings),
requests AS (SELECT user_id, business_id FROM truth),
averages AS (SELECT '' AS user_id, 0::DOUBLE AS avg_stars WHERE false),
{_PREDICTIONS}
SELECT 'item_based' AS method, count(*) AS n_test, count(stars) AS n_predicted,
       sqrt(avg((stars - actual) ** 2)) AS rmse, avg(abs(stars - actual)) AS mae
FROM truth LEFT JOIN item_based USING (user_id, business_id)
UNION ALL
SELECT 'user_based', count(*), count(stars), sqrt(avg((stars - actual) ** 2)), avg(abs(stars - actual))
FROM truth LEFT JOIN user_based USING (user_id, business_id)"""
