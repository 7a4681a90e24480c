"""DuckDB queries for TF-IDF profiles and content-based matching."""

from starsift.plans.common_sql import IS_HOLDOUT, PROFILE_TOKENS, STOPWORDS


def _profile_ctes(source: str = "reviews") -> str:
    return f"""documents AS (SELECT * FROM {source} WHERE business_id IS NOT NULL),
frequencies AS (
    SELECT business_id, term, count(*) AS n, count(*) / max(count(*)) OVER (PARTITION BY business_id) AS tf
    FROM (SELECT business_id, unnest({PROFILE_TOKENS}) AS term FROM documents)
    WHERE term NOT IN {STOPWORDS} GROUP BY business_id, term),
rarity AS (
    SELECT term, count(*) AS n_businesses, log2((SELECT count(DISTINCT business_id) FROM documents) / count(*)) AS idf
    FROM frequencies GROUP BY term),
business_terms AS (
    SELECT business_id, term,
           row_number() OVER (PARTITION BY business_id ORDER BY round(tf * idf, 9) DESC, term)::INT AS rank,
           tf * idf AS score
    FROM frequencies JOIN rarity USING (term) QUALIFY rank <= 200),
user_terms AS (
    SELECT user_id, term, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, term)::INT AS rank
    FROM (SELECT DISTINCT user_id, term, round(score, 9) AS score
          FROM documents JOIN business_terms USING (business_id) WHERE user_id IS NOT NULL)
    QUALIFY rank <= 500),
vocabulary AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id FROM business_terms GROUP BY term),
model AS (
    SELECT kind, id, list(term_id ORDER BY rank) AS features
    FROM (SELECT 'business' AS kind, business_id AS id, term, rank FROM business_terms
          UNION ALL SELECT 'user', user_id, term, rank FROM user_terms)
    JOIN vocabulary USING (term) GROUP BY kind, id)"""


def _scored_pairs_cte(pairs_table: str) -> str:
    return f"""scored AS (
    SELECT user_id, business_id,
           coalesce(len(list_intersect(u.features, b.features))
                    / sqrt(list_unique(u.features) * list_unique(b.features)), 0) AS sim
    FROM {pairs_table}
    LEFT JOIN (FROM model WHERE kind = 'user') u ON u.id = user_id
    LEFT JOIN (FROM model WHERE kind = 'business') b ON b.id = business_id)"""


BUSINESS_TERM_FREQUENCIES = f"WITH {_profile_ctes()} SELECT * FROM frequencies"

TERM_IDF = f"WITH {_profile_ctes()} SELECT * FROM rarity"

BUSINESS_PROFILES = f"WITH {_profile_ctes()} SELECT * FROM business_terms"

USER_PROFILES = f"""WITH {_profile_ctes()}
SELECT user_id, term, min(rank) AS best_rank, count(*)::INT AS n_places FROM user_terms GROUP BY ALL"""

CONTENT_MODEL_TRAIN = f"WITH {_profile_ctes()} SELECT * FROM model"

CONTENT_MATCH_PREDICT = f"WITH {_profile_ctes()}, {_scored_pairs_cte('test_pairs')} SELECT * FROM scored WHERE round(sim, 9) >= 0.01"

CONTENT_HOLDOUT_RECALL = f"""WITH {_profile_ctes(f"(FROM reviews WHERE NOT {IS_HOLDOUT})")},
cases AS (
    SELECT DISTINCT user_id, business_id FROM reviews
    WHERE {IS_HOLDOUT} AND user_id IS NOT NULL AND business_id IS NOT NULL),
{_scored_pairs_cte("cases")}
SELECT cutoff_percent, count(sim) AS n_test, count(*) FILTER (round(sim, 9) >= cutoff_percent / 100) AS n_matched,
       n_matched / nullif(n_test, 0) AS recall
FROM (SELECT unnest([1, 5, 10, 20, 30]) AS cutoff_percent) LEFT JOIN scored ON true GROUP BY cutoff_percent"""
