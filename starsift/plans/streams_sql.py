"""DuckDB queries for the final state of each streaming query."""

from starsift.plans.baskets_sql import CANDIDATE_SET_SUPPORT
from starsift.plans.collaborative_sql import TEST_PREDICTIONS
from starsift.plans.graphs_sql import COVISIT_GRAPH_EDGES
from starsift.plans.loading_sql import FEED_LINES, LATEST_RATINGS, REVIEW_COLUMNS
from starsift.plans.reviews_sql import (
    BUSY_BUSINESSES_DEFAULT_LAYOUT,
    CATEGORY_RATINGS,
    WORD_COUNTS,
)

STREAM_REVIEW_INGEST = f"WITH {FEED_LINES} SELECT DISTINCT {REVIEW_COLUMNS} FROM feed_lines WHERE status = 'ok'"

STREAM_FEED_DAILY_QUALITY = f"""WITH {FEED_LINES}
SELECT received_at::DATE AS received_day, count(*) AS n_lines, count(*) FILTER (status <> 'ok') AS n_invalid,
       count(*) FILTER (status = 'ok' AND received_at::DATE - try_cast(date[:10] AS DATE) > 7) AS n_late
FROM feed_lines GROUP BY 1"""

STREAM_MONTHLY_REVIEWS = """
SELECT CASE WHEN regexp_matches(date, '^[0-9]{4}-(0[1-9]|1[0-2])') THEN date[:7] END AS month,
       count(*) AS n_reviews, avg(stars) AS avg_stars
FROM (SELECT DISTINCT review_id, date, stars FROM reviews) GROUP BY 1"""

STREAM_BUSY_BUSINESSES = BUSY_BUSINESSES_DEFAULT_LAYOUT

STREAM_CATEGORY_RATINGS = CATEGORY_RATINGS

STREAM_TOP_WORDS = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n FROM ({WORD_COUNTS}) QUALIFY rank <= 100"""

STREAM_LATEST_RATINGS = f"SELECT * EXCLUDE (n_reviews) FROM ({LATEST_RATINGS})"

STREAM_ITEM_CF_SCORING = f"""WITH {TEST_PREDICTIONS}
SELECT user_id, business_id, stars, coalesce(n_neighbours, 0) AS n_neighbours
FROM test_pairs LEFT JOIN item_based USING (user_id, business_id)
WHERE user_id IS NOT NULL AND business_id IS NOT NULL"""

STREAM_COVISIT_EDGES = f"SELECT src, dst FROM ({COVISIT_GRAPH_EDGES})"

STREAM_CANDIDATE_SUPPORT = f"SELECT set_id, support FROM ({CANDIDATE_SET_SUPPORT})"
