"""Common table expressions shared by the DuckDB queries. These are reference definitions, not tuned for performance."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


SIMPLE_TOKENS = rf"regexp_extract_all(regexp_replace(lower(text), '[(\[,.!?:;\])]', '', 'g'), '[^{_WHITESPACE_CHARS}\x1c-\x1f]+')"
PROFILE_TOKENS = r"regexp_extract_all(regexp_replace(lower(text), '\p{Nd}', '', 'g'), '[\p{L}\p{N}_]+')"
STOPWORDS = f"(SELECT {trim_sql('word')} FROM stopwords)"

WORDS = f"""words AS (
    SELECT * FROM (SELECT review_id, business_id, unnest({SIMPLE_TOKENS}) AS word FROM reviews)
    WHERE word NOT IN {STOPWORDS})"""

TAGS = f"""listed_tags AS (
    SELECT business_id, state, {trim_sql("piece")} AS category
    FROM (SELECT business_id, state, unnest(string_split(categories, ',')) AS piece FROM businesses)),
tags AS (SELECT DISTINCT business_id, category FROM listed_tags WHERE category <> '')"""

VISITED = """visited AS (
    SELECT DISTINCT user_id, business_id FROM visits WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"""

NV_VISITS = """nv_visits AS (
    SELECT user_id, business_id FROM reviews JOIN businesses USING (business_id) WHERE state = 'NV')"""

CSV_LINES = """csv_lines AS (
    SELECT line_id, split_part(line, ',', 1) AS user_id, split_part(line, ',', 2) AS business_id,
           CASE WHEN line = 'user_id,business_id' THEN 'header'
                WHEN user_id = '' OR business_id = '' THEN 'bad' ELSE 'ok' END AS status
    FROM basket_lines)"""

IS_HOLDOUT = "coalesce(date LIKE '2023%', false)"


def ratings(source: str = "reviews") -> str:
    """Build the CTEs ``rated`` (non-null user, business and stars) and ``ratings`` (latest per user-business pair)."""
    return f"""rated AS (
    SELECT * FROM {source} WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL),
ratings AS (
    SELECT * FROM rated
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY date DESC NULLS LAST, review_id DESC) = 1)"""
