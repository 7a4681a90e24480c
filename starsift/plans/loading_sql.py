"""DuckDB queries for feed ingestion, upserts and exports."""

from starsift.plans.common_sql import CSV_LINES, NV_VISITS, ratings, trim_sql


def _json_objects_sql(table: str) -> str:
    return f"""(SELECT *, CASE WHEN starts_with(body, '{{') AND json_valid(body) THEN body END AS doc
        FROM (SELECT *, {trim_sql("line")} AS body FROM {table}))"""


def _string_fields_sql(*fields: str) -> str:
    return ", ".join(
        f"CASE WHEN json_type(doc, '{f}') = 'VARCHAR' THEN (doc ->> '{f}') END AS {f}"
        for f in fields
    )


def _upsert_sql(target: str, source: str, key: str, columns: str) -> str:
    return f"""updates AS (
    SELECT {columns} FROM {source} WHERE status = 'ok' QUALIFY line_id = max(line_id) OVER (PARTITION BY {key}))
SELECT DISTINCT {columns}, 'kept' AS origin FROM {target} ANTI JOIN updates USING ({key})
UNION ALL
SELECT *, CASE WHEN {key} IN (SELECT {key} FROM {target}) THEN 'replaced' ELSE 'inserted' END FROM updates"""


_JSON_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"
REVIEW_COLUMNS = "review_id, user_id, business_id, stars, text, date"

FEED_LINES = f"""feed_values AS (
    SELECT line_id, received_at, doc, {_string_fields_sql("review_id", "user_id", "business_id", "text", "date")},
           CASE WHEN json_type(doc, 'stars') IN {_JSON_NUMBER_TYPES} THEN (doc ->> 'stars')::DOUBLE END AS stars
    FROM {_json_objects_sql("review_feed")}),
feed_lines AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
                   WHEN NOT coalesce(review_id <> '' AND user_id <> '' AND business_id <> '', false) THEN 'bad_id'
                   WHEN NOT coalesce(stars BETWEEN 1 AND 5, false) THEN 'bad_stars'
                   WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                        AND try_cast(date[:10] AS DATE) >= DATE '0001-01-01' THEN 'ok'
                   ELSE 'bad_date' END AS status
    FROM feed_values)"""

REVIEW_JSON_INGEST = f"""WITH {FEED_LINES}
SELECT line_id, status, {REVIEW_COLUMNS} FROM feed_lines WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM feed_lines WHERE status <> 'ok'"""

BASKET_CSV_INGEST = f"""WITH {CSV_LINES}
SELECT line_id, status, user_id, business_id FROM csv_lines WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM csv_lines WHERE status <> 'ok'"""

REVIEW_TABLE_UPSERT = f"WITH {FEED_LINES}, {_upsert_sql('reviews', 'feed_lines', 'review_id', REVIEW_COLUMNS)}"

BUSINESS_CATALOG_UPSERT = f"""WITH records AS (
    SELECT *, CASE WHEN business_id <> '' THEN 'ok' END AS status
    FROM (SELECT line_id, {_string_fields_sql("business_id", "name", "state", "categories")} FROM {_json_objects_sql("business_feed")})),
{_upsert_sql("businesses", "records", "business_id", "business_id, name, state, categories")}"""

USER_AVERAGES_LOAD = f"""
SELECT entry.key AS user_id, entry.value::DOUBLE AS avg_stars
FROM {_json_objects_sql("user_averages")}, json_each(doc) AS entry WHERE entry.type IN {_JSON_NUMBER_TYPES}
QUALIFY row_number() OVER (PARTITION BY entry.key ORDER BY line_id DESC, entry.id DESC) = 1"""

USER_AVERAGES_EXPORT = f"""WITH {ratings()}
SELECT user_id, count(*) AS n_reviews, avg(stars) AS avg_stars FROM rated GROUP BY 1"""

STATE_VISITS_EXPORT = f"WITH {NV_VISITS} SELECT * FROM nv_visits"

ALL_STATES_VISITS_EXPORT = """
SELECT state, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses
FROM reviews JOIN businesses USING (business_id) WHERE state <> '' GROUP BY state"""

LATEST_RATINGS = f"""WITH {ratings()},
counts AS (SELECT user_id, business_id, count(DISTINCT review_id) AS n_reviews FROM rated GROUP BY ALL)
SELECT user_id, business_id, review_id, stars, date, n_reviews FROM ratings JOIN counts USING (user_id, business_id)"""

INDEXED_RATING_MATRIX = f"""WITH {ratings()}
SELECT user_id, business_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY business_id) - 1 AS business_idx, stars
FROM ratings"""
