"""DuckDB queries for exact set similarity."""


def _build_pair_ctes(key_col: str, member_col: str) -> str:
    """Build the ``sets`` and ``pairs`` CTEs; ``pairs`` holds every pair of overlapping sets, in both orders."""
    return f"""sets AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n
    FROM (SELECT DISTINCT {key_col} AS id, {member_col} AS member FROM reviews) WHERE id IS NOT NULL AND member IS NOT NULL),
pairs AS (
    SELECT a.id AS id1, b.id AS id2, a.n AS n1, b.n AS n2, count(*) AS n_common,
           count(*) / (a.n + b.n - count(*)) AS sim
    FROM sets a JOIN sets b ON a.member = b.member AND a.id <> b.id GROUP BY 1, 2, 3, 4)"""


_BUSINESS_PAIR_CTES = _build_pair_ctes("business_id", "user_id")

SIMILAR_BUSINESSES_EXACT = f"""WITH {_BUSINESS_PAIR_CTES}
SELECT id1 AS b1, id2 AS b2, n_common, n1 + n2 - n_common AS n_union, sim
FROM pairs WHERE id1 < id2 AND 20 * n_common >= n_union"""

BUSINESS_COOCCURRENCE = f"""WITH {_BUSINESS_PAIR_CTES}
SELECT id1 AS b1, id2 AS b2, n_common, n1, n2 FROM pairs WHERE id1 < id2 AND n_common >= 3"""

SIMILAR_USERS = f"""WITH {_build_pair_ctes("user_id", "business_id")}
SELECT id1 AS u1, id2 AS u2, n_common, sim FROM pairs WHERE id1 < id2 AND n1 >= 3 AND n2 >= 3 AND sim >= 0.25"""

SIMILAR_BUSINESS_NEIGHBOURS = f"""WITH {_BUSINESS_PAIR_CTES}
SELECT id1 AS business_id, row_number() OVER (PARTITION BY id1 ORDER BY sim DESC, id2)::INT AS rank,
       id2 AS neighbour_id, sim
FROM pairs QUALIFY rank <= 10"""

SIMILAR_BUSINESS_CLUSTERS = f"""WITH RECURSIVE {_BUSINESS_PAIR_CTES},
links AS (SELECT id1, id2 FROM pairs WHERE 21 * n_common >= n1 + n2),
reached(root, id) AS (
    SELECT DISTINCT id, id FROM sets WHERE id NOT IN (SELECT id1 FROM links WHERE id2 < id1)
    UNION
    SELECT root, id2 FROM reached JOIN links ON id = id1 WHERE root < id2)
SELECT id AS business_id, min(root) AS cluster_id, count(*) OVER (PARTITION BY min(root)) AS cluster_size
FROM reached GROUP BY id"""
