"""DuckDB queries for frequent itemsets and association rules."""

from starsift.plans.common_sql import CSV_LINES, NV_VISITS, TAGS, VISITED


def _frequent_itemsets_cte(baskets_sql: str) -> str:
    """Build the ``frequent`` CTE from a query returning distinct ``(basket, item, chunk, min_support)`` rows."""
    return f"""baskets(basket, item, chunk, min_support) AS ({baskets_sql}),
occurrences(basket, chunk, itemset) AS (
    SELECT basket, chunk, [item] FROM baskets QUALIFY count(*) OVER (PARTITION BY chunk, item) >= min_support
    UNION ALL
    SELECT basket, chunk, list_append(itemset, item)
    FROM occurrences JOIN baskets USING (basket, chunk) WHERE item > itemset[-1]
    QUALIFY count(*) OVER (PARTITION BY chunk, itemset, item) >= min_support),
frequent AS (SELECT itemset, len(itemset)::INT AS size, count(*) AS support FROM occurrences GROUP BY chunk, itemset)"""


_VISIT_ITEMSETS = f"{VISITED}, {_frequent_itemsets_cte('SELECT user_id, business_id, 0, 6 FROM visited')}"

_RULE_SPLITS = """splits AS (
    SELECT list_filter(itemset, lambda item: item <> consequent) AS antecedent, consequent, support
    FROM (SELECT itemset, support, unnest(itemset) AS consequent FROM frequent WHERE size > 1))"""

_RULES = f"""{_VISIT_ITEMSETS}, {_RULE_SPLITS},
rules AS (
    SELECT antecedent, consequent, splits.support, splits.support / body.support AS confidence,
           confidence / (head.support / (SELECT count(DISTINCT user_id) FROM visited)) AS lift
    FROM splits JOIN frequent body ON body.itemset = antecedent JOIN frequent head ON head.itemset = [consequent]
    WHERE 5 * splits.support >= 4 * body.support)"""

FREQUENT_BUSINESS_SETS = f"""WITH RECURSIVE {CSV_LINES},
{_frequent_itemsets_cte("SELECT DISTINCT user_id, business_id, 0, 9 FROM csv_lines WHERE status = 'ok'")}
SELECT * FROM frequent"""

FREQUENT_USER_SETS = f"""WITH RECURSIVE {CSV_LINES},
{_frequent_itemsets_cte("SELECT DISTINCT business_id, user_id, 0, 9 FROM csv_lines WHERE status = 'ok'")}
SELECT * FROM frequent"""

LARGE_BASKET_ITEMSETS = f"""WITH RECURSIVE {NV_VISITS},
pairs AS (SELECT DISTINCT * FROM nv_visits WHERE user_id IS NOT NULL),
{_frequent_itemsets_cte("SELECT user_id, business_id, 0, 9 FROM pairs QUALIFY count(*) OVER (PARTITION BY user_id) > 10")}
SELECT * FROM frequent"""

FREQUENT_CATEGORY_SETS = f"""WITH RECURSIVE {TAGS},
{_frequent_itemsets_cte("SELECT *, 0, (SELECT greatest(3, count(DISTINCT business_id) / 200) FROM tags) FROM tags")}
SELECT * FROM frequent"""

USER_BASKETS = f"""WITH {VISITED}
SELECT user_id, list(business_id ORDER BY business_id) AS business_ids, count(*)::INT AS size
FROM visited GROUP BY 1 HAVING count(*) > 5"""

ITEMSET_LEVELS = f"""WITH RECURSIVE {_VISIT_ITEMSETS}
SELECT size, count(*) AS n_itemsets, len(list_distinct(flatten(list(itemset)))) AS n_businesses,
       max(support) AS max_support, sum(support)::BIGINT AS total_support
FROM frequent GROUP BY size"""

SON_CHUNK_CANDIDATES = f"""WITH RECURSIVE {VISITED},
chunked AS (SELECT *, ascii(user_id) % 2 AS chunk FROM visited),
sizes AS (SELECT chunk, count(DISTINCT user_id) AS n FROM chunked GROUP BY 1),
thresholds AS (SELECT chunk, (9 * n - 1) // sum(n) OVER () + 1 AS threshold FROM sizes),
{_frequent_itemsets_cte("SELECT user_id, business_id, chunk, threshold FROM chunked JOIN thresholds USING (chunk)")}
SELECT itemset, size, count(*)::INT AS n_chunks FROM frequent GROUP BY ALL"""

CANDIDATE_SET_SUPPORT = f"""WITH {VISITED},
watched AS (SELECT set_id, coalesce(list_distinct(business_ids), []) AS members FROM candidate_sets),
holders AS (
    SELECT set_id, user_id
    FROM (SELECT set_id, len(members) AS n, unnest(members) AS business_id FROM watched)
    JOIN visited USING (business_id) GROUP BY set_id, user_id, n HAVING count(*) = n)
SELECT set_id, len(members)::INT AS size, count(user_id) AS support, count(user_id) >= 6 AS frequent
FROM watched LEFT JOIN holders USING (set_id) GROUP BY set_id, members"""

TWO_PASS_BUSINESS_SETS = f"""WITH RECURSIVE {VISITED}, {_frequent_itemsets_cte("SELECT user_id, business_id, 0, 9 FROM visited")}
SELECT * FROM frequent"""

CLOSED_ITEMSETS = f"""WITH RECURSIVE {_VISIT_ITEMSETS}, {_RULE_SPLITS}
SELECT *, NOT EXISTS (FROM splits WHERE antecedent = itemset) AS maximal
FROM frequent WHERE NOT EXISTS (FROM splits WHERE antecedent = itemset AND splits.support = frequent.support)"""

ASSOCIATION_RULES = f"WITH RECURSIVE {_RULES} SELECT * FROM rules"

RULE_BASED_RECOMMENDATIONS = f"""WITH RECURSIVE {_RULES},
fired AS (
    SELECT user_id, consequent AS business_id, confidence
    FROM (SELECT *, unnest(antecedent) AS needed FROM rules) JOIN visited ON needed = visited.business_id
    GROUP BY user_id, antecedent, consequent, confidence HAVING count(*) = len(antecedent)),
best AS (
    SELECT user_id, business_id, max(confidence) AS confidence
    FROM fired ANTI JOIN visited USING (user_id, business_id) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, business_id)::INT AS rank,
       business_id, confidence
FROM best QUALIFY rank <= 3"""

FREQUENT_BUSINESS_SEQUENCES = """WITH RECURSIVE dated AS (
    SELECT user_id, business_id, try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day
    FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND date NOT LIKE '0000%'),
discoveries AS (SELECT user_id, business_id, min(day) AS day FROM dated WHERE day IS NOT NULL GROUP BY ALL),
followed(user_id, business_ids, last_day) AS (
    SELECT user_id, [business_id], day FROM discoveries
    UNION ALL
    SELECT user_id, list_append(business_ids, business_id), day
    FROM followed JOIN discoveries USING (user_id) WHERE day > last_day
    QUALIFY count(*) OVER (PARTITION BY business_ids, business_id) >= 4)
SELECT business_ids, len(business_ids)::INT AS size, count(*) AS support
FROM followed WHERE len(business_ids) > 1 GROUP BY ALL"""
