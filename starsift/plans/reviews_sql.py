"""DuckDB queries for review reports and statistics."""

from starsift.plans.common_sql import PROFILE_TOKENS, SIMPLE_TOKENS, TAGS, WORDS

_BUSINESS_PARTITIONS_CTE = """placed AS (
    SELECT business_id, count(*) AS n_reviews,
           CASE WHEN business_id <> '' THEN ((unicode(business_id) - unicode(business_id[-1])) % 20 + 20) % 20
                ELSE 0 END AS partition_id
    FROM reviews GROUP BY business_id)"""

REVIEW_SUMMARY_REPORT = f"""WITH {WORDS},
users AS (
    SELECT user_id, count(*) AS n FROM reviews WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, user_id LIMIT 10),
common AS (SELECT word, count(*) AS n FROM words GROUP BY 1 ORDER BY n DESC, word LIMIT 10)
SELECT count(*) AS n_reviews, count(*) FILTER (date LIKE '2021%') AS n_in_year, count(DISTINCT user_id) AS n_users,
       (SELECT coalesce(list({{'user_id': user_id, 'n_reviews': n}} ORDER BY n DESC, user_id), []) FROM users)
           AS top_users,
       (SELECT coalesce(list(word ORDER BY n DESC, word), []) FROM common) AS top_words
FROM reviews"""

CATEGORY_RATINGS = f"""WITH {TAGS}
SELECT category, count(*) AS n_reviews, sum(stars) / count(*) AS avg_stars
FROM reviews JOIN listed_tags USING (business_id) WHERE stars IS NOT NULL GROUP BY category"""

TOP_CATEGORIES_REPORT = f"""
SELECT row_number() OVER (ORDER BY avg_stars DESC, category)::INT AS rank, category, avg_stars
FROM ({CATEGORY_RATINGS}) QUALIFY rank <= 20"""

CATEGORY_RATINGS_BY_STATE = f"""WITH {TAGS}
SELECT state, category, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses, avg(stars) AS avg_stars
FROM reviews JOIN listed_tags USING (business_id) WHERE stars IS NOT NULL GROUP BY state, category"""

BUSY_BUSINESSES_DEFAULT_LAYOUT = """
SELECT business_id, count(*) AS n_reviews FROM reviews WHERE business_id IS NOT NULL GROUP BY 1 HAVING count(*) > 50"""

BUSY_BUSINESSES_CUSTOM_LAYOUT = f"""WITH {_BUSINESS_PARTITIONS_CTE}
SELECT *, (sum(n_reviews) OVER (PARTITION BY partition_id))::BIGINT AS partition_rows
FROM placed QUALIFY business_id IS NOT NULL AND n_reviews > 50"""

PARTITION_SIZE_PROFILE = f"""WITH {_BUSINESS_PARTITIONS_CTE}
SELECT range::INT AS partition_id, coalesce(sum(n_reviews), 0)::BIGINT AS n_rows, count(business_id) AS n_businesses,
       coalesce(max(n_reviews) FILTER (business_id IS NOT NULL), 0) AS largest_business_rows
FROM range(20) LEFT JOIN placed ON range = placed.partition_id GROUP BY range"""

YEARLY_REVIEW_STATS = """
SELECT CASE WHEN regexp_matches(date, '^[0-9]{4}') THEN date[:4]::INT END AS year, count(*) AS n_reviews,
       count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses, avg(stars) AS avg_stars
FROM reviews GROUP BY 1"""

TOP_REVIEWERS_PER_STATE = """
SELECT state, row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, user_id)::INT AS rank,
       user_id, count(*) AS n_reviews
FROM reviews JOIN businesses USING (business_id) WHERE user_id IS NOT NULL AND state IS NOT NULL
GROUP BY state, user_id QUALIFY rank <= 10"""

REVIEW_TOKENS = f"""
SELECT review_id, coalesce({SIMPLE_TOKENS}, []) AS simple_tokens, coalesce({PROFILE_TOKENS}, []) AS profile_tokens
FROM (SELECT DISTINCT review_id, text FROM reviews)"""

WORD_COUNTS = f"WITH {WORDS} SELECT word, count(*) AS n, count(DISTINCT review_id) AS n_reviews FROM words GROUP BY 1"

CATEGORY_TOP_WORDS = f"""WITH {WORDS}, {TAGS}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, word)::INT AS rank,
       word, count(*) AS n
FROM words JOIN tags USING (business_id) GROUP BY category, word QUALIFY rank <= 10"""
