"""DuckDB queries for the user graph and its communities.

Iterative edge removal has no SQL equivalent here; the tests verify it by replaying the removals.
"""

from starsift.plans.common_sql import NV_VISITS, TAGS, VISITED

_ARCS = """arcs AS (
    SELECT a.user_id, b.user_id AS neighbour, count(*) AS n_common
    FROM visited a JOIN visited b ON a.business_id = b.business_id AND a.user_id <> b.user_id
    GROUP BY 1, 2 HAVING count(*) >= 7),
degrees AS (SELECT user_id, count(*) AS degree FROM arcs GROUP BY 1)"""

_GRAPH = f"{VISITED}, {_ARCS}"

_LABEL_PROPAGATION_STEPS = ", ".join(
    f"""labels{step} AS (
    SELECT arcs.user_id, label FROM arcs JOIN labels{step - 1} voter ON voter.user_id = neighbour
    GROUP BY arcs.user_id, label
    QUALIFY row_number() OVER (PARTITION BY arcs.user_id ORDER BY count(*) DESC, label) = 1)"""
    for step in range(1, 6)
)

_COMMUNITY_MEMBERS = f"""labels0 AS (SELECT user_id, user_id AS label FROM degrees), {_LABEL_PROPAGATION_STEPS},
members AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY label) AS community, count(*) OVER (PARTITION BY label) AS size
    FROM labels5),
ties AS (
    SELECT own.*, far.community AS other
    FROM arcs JOIN members own USING (user_id) JOIN members far ON far.user_id = neighbour)"""

_SHORTEST_PATHS = """paths(root, user_id, dist, n_paths) USING KEY (root, user_id) AS (
    SELECT user_id, user_id, 0, 1::DOUBLE FROM degrees
    UNION ALL
    SELECT paths.root, neighbour, paths.dist + 1, sum(paths.n_paths)
    FROM paths JOIN arcs USING (user_id)
    ANTI JOIN recurring.paths seen ON seen.root = paths.root AND seen.user_id = neighbour
    GROUP BY ALL)"""

# Compute edge betweenness from its definition: the number of shortest s-t paths through an edge (u, v) is
# the path count from s to u times the path count from v to t.
_BETWEENNESS_SCORES = f"""{_SHORTEST_PATHS},
scores AS (
    SELECT arcs.user_id AS src, neighbour AS dst, sum(lead.n_paths * rest.n_paths / whole.n_paths) AS betweenness
    FROM arcs JOIN paths lead USING (user_id) JOIN paths rest ON rest.root = neighbour
    JOIN paths whole ON whole.root = lead.root AND whole.user_id = rest.user_id
    WHERE arcs.user_id < neighbour AND whole.dist = lead.dist + 1 + rest.dist GROUP BY ALL)"""

COVISIT_GRAPH_EDGES = f"WITH {_GRAPH} SELECT user_id AS src, neighbour AS dst, n_common FROM arcs WHERE src < dst"

GRAPH_ADJACENCY = f"""WITH {_GRAPH}
SELECT user_id, list(neighbour ORDER BY neighbour) AS neighbours, count(*) AS degree FROM arcs GROUP BY 1"""

GRAPH_THRESHOLD_SWEEP = f"""WITH RECURSIVE {VISITED},
thresholds AS (SELECT range::INT AS min_common FROM range(3, 11)),
shared AS (
    SELECT a.user_id, b.user_id AS neighbour, count(*) AS n_common
    FROM visited a JOIN visited b ON a.business_id = b.business_id AND a.user_id <> b.user_id GROUP BY 1, 2),
arcs AS (FROM shared JOIN thresholds ON n_common >= min_common),
reached(min_common, root, user_id) AS (
    SELECT min_common, user_id, user_id FROM arcs
    UNION
    SELECT min_common, root, neighbour FROM reached JOIN arcs USING (min_common, user_id) WHERE root < neighbour),
sizes AS (
    SELECT min_common, count(*) AS size
    FROM (SELECT min_common, min(root) AS component FROM reached GROUP BY min_common, user_id)
    GROUP BY min_common, component)
SELECT min_common, coalesce(sum(size), 0)::BIGINT AS n_users,
       (SELECT count(*) // 2 FROM arcs WHERE arcs.min_common = thresholds.min_common) AS n_edges,
       count(size) AS n_components, coalesce(max(size), 0) AS largest_component
FROM thresholds LEFT JOIN sizes USING (min_common) GROUP BY thresholds.min_common"""

SHORTEST_PATH_COUNTS = f"WITH RECURSIVE {_GRAPH}, {_SHORTEST_PATHS} SELECT * FROM paths"

CONNECTED_COMPONENTS = f"""WITH RECURSIVE {_GRAPH}, {_SHORTEST_PATHS}
SELECT user_id, min(root) AS component, count(*) AS size FROM paths GROUP BY 1"""

EDGE_BETWEENNESS_REPORT = (
    f"WITH RECURSIVE {_GRAPH}, {_BETWEENNESS_SCORES} SELECT * FROM scores"
)

TOP_EDGE_CUT = f"""WITH RECURSIVE {_GRAPH}, {_BETWEENNESS_SCORES},
marked AS (
    SELECT unnest([src, dst]) AS user_id, unnest([dst, src]) AS neighbour,
           betweenness >= (SELECT max(betweenness) FROM scores) * (1 - 1e-9) AS cut
    FROM scores),
reached(root, user_id) AS (
    SELECT user_id, user_id FROM degrees
    UNION
    SELECT root, neighbour FROM reached JOIN marked USING (user_id) WHERE NOT cut)
SELECT * FROM (SELECT user_id, min(root) AS component_before FROM paths GROUP BY 1)
JOIN (SELECT user_id, min(root) AS component_after FROM reached GROUP BY 1) USING (user_id)
JOIN (SELECT user_id, count(*) FILTER (cut) AS edges_lost FROM marked GROUP BY 1) USING (user_id)"""

LABEL_PROPAGATION_COMMUNITIES = f"""WITH {_GRAPH}, {_COMMUNITY_MEMBERS}
SELECT row_number() OVER (ORDER BY size, community) AS position, size, list(user_id ORDER BY user_id) AS members
FROM members GROUP BY community, size"""

STATE_REVIEWER_COMMUNITIES = f"""WITH {NV_VISITS},
visited AS (SELECT DISTINCT * FROM nv_visits WHERE user_id IS NOT NULL), {_ARCS}, {_COMMUNITY_MEMBERS}
SELECT * FROM members JOIN degrees USING (user_id)"""

COMMUNITY_MODULARITY = f"""WITH {_GRAPH}, {_COMMUNITY_MEMBERS}
SELECT community, size, count(*) FILTER (other = community) // 2 AS inner_edges, count(*) AS total_degree,
       2 * inner_edges / n_arcs - (total_degree / n_arcs) ** 2 AS contribution
FROM (SELECT *, count(*) OVER () AS n_arcs FROM ties) GROUP BY community, size, n_arcs"""

COMMUNITY_BRIDGE_USERS = f"""WITH {_GRAPH}, {_COMMUNITY_MEMBERS}
SELECT user_id, community, degree, count(*) AS outside_links, count(DISTINCT other) AS n_other_communities
FROM ties JOIN degrees USING (user_id) WHERE other <> community GROUP BY ALL"""

COMMUNITY_TOP_CATEGORIES = f"""WITH {_GRAPH}, {_COMMUNITY_MEMBERS}, {TAGS}
SELECT community, row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, category)::INT AS rank,
       category, count(*) AS n_visits
FROM members JOIN visited USING (user_id) JOIN tags USING (business_id)
GROUP BY community, category QUALIFY rank <= 3"""

COMMUNITY_RECOMMENDATIONS = f"""WITH {_GRAPH}, {_COMMUNITY_MEMBERS},
favourites AS (
    SELECT community, business_id, count(*) AS n_members FROM members JOIN visited USING (user_id) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_members DESC, business_id)::INT AS rank,
       business_id, n_members
FROM members JOIN favourites USING (community) ANTI JOIN visited USING (user_id, business_id) QUALIFY rank <= 3"""

USER_LINK_SUGGESTIONS = f"""WITH {_GRAPH},
candidates AS (
    SELECT a.neighbour AS user_id, b.neighbour AS suggested_id, count(*) AS n_common, sum(1 / ln(degree)) AS score
    FROM arcs a JOIN arcs b USING (user_id) JOIN degrees USING (user_id)
    WHERE a.neighbour <> b.neighbour GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, suggested_id)::INT AS rank,
       suggested_id, n_common, score
FROM candidates ANTI JOIN (SELECT user_id, neighbour AS suggested_id FROM arcs) USING (user_id, suggested_id)
QUALIFY rank <= 5"""

OVERLAPPING_COMMUNITIES = f"""WITH RECURSIVE {_GRAPH},
links AS (SELECT user_id AS src, neighbour AS dst FROM arcs WHERE src < dst),
triangles AS (
    SELECT [[a.src, a.dst], [b.src, b.dst], [c.src, c.dst]] AS sides
    FROM links a JOIN links b ON b.src = a.dst JOIN links c ON c.src = a.src AND c.dst = b.dst),
touching AS (SELECT DISTINCT link, other FROM triangles, unnest(sides) one(link), unnest(sides) two(other)),
chains(link, name) USING KEY (link) AS (
    SELECT link, min(other) FROM touching GROUP BY 1
    UNION ALL
    SELECT other, min(chains.name)
    FROM chains JOIN touching USING (link) JOIN recurring.chains known ON known.link = other
    WHERE chains.name < known.name GROUP BY 1),
members AS (SELECT DISTINCT name, unnest(link) AS user_id FROM chains)
SELECT name[1] AS community_src, name[2] AS community_dst, user_id,
       count(*) OVER (PARTITION BY name) AS size, count(*) OVER (PARTITION BY user_id) AS n_communities
FROM members"""

# Remove each user in turn and label each resulting component with the removed user's smallest neighbour id in it.
_COMPONENTS_AFTER_REMOVAL = """reached(gone, neighbour, user_id) AS (
    SELECT user_id, neighbour, neighbour FROM arcs
    UNION
    SELECT gone, reached.neighbour, arcs.neighbour FROM reached JOIN arcs USING (user_id) WHERE arcs.neighbour <> gone),
parts AS (SELECT gone, user_id, min(neighbour) AS part FROM reached GROUP BY ALL)"""

# Two edges are in the same block (biconnected component) if removing any single user leaves them connected.
USER_GRAPH_BLOCKS = f"""WITH RECURSIVE {_GRAPH}, {_COMPONENTS_AFTER_REMOVAL},
cut_users AS (SELECT gone FROM parts GROUP BY 1 HAVING count(DISTINCT part) > 1),
links AS (
    SELECT src, dst, list([gone, part] ORDER BY gone) AS sides
    FROM (SELECT user_id AS src, neighbour AS dst FROM arcs WHERE src < dst)
    JOIN parts ON user_id = CASE WHEN gone = src THEN dst ELSE src END GROUP BY ALL),
blocks AS (
    SELECT sides, min([src, dst]) AS name, count(DISTINCT member) AS block_size
    FROM links, unnest([src, dst]) ends(member) GROUP BY 1)
SELECT src, dst, name[1] AS block_src, name[2] AS block_dst, block_size, block_size = 2 AS is_bridge,
       src IN (FROM cut_users) AS src_is_cut, dst IN (FROM cut_users) AS dst_is_cut
FROM links JOIN blocks USING (sides)"""

USER_BROKERAGE = f"""WITH RECURSIVE {_GRAPH}, {_SHORTEST_PATHS}, {_COMPONENTS_AFTER_REMOVAL},
through AS (
    SELECT one.root AS user_id, sum(one.n_paths * two.n_paths / whole.n_paths) AS share
    FROM paths one JOIN paths two ON two.root = one.root AND one.user_id < two.user_id
    JOIN paths whole ON whole.root = one.user_id AND whole.user_id = two.user_id
    WHERE one.dist > 0 AND two.dist > 0 AND whole.dist = one.dist + two.dist GROUP BY 1),
losses AS (
    SELECT gone AS user_id, count(*) AS n_parts, (sum(size) - max(size))::BIGINT AS n_cut_off,
           ((sum(size) * sum(size) - sum(size * size)) // 2)::BIGINT AS n_parted_pairs
    FROM (SELECT gone, count(*) AS size FROM parts GROUP BY gone, part) GROUP BY 1)
SELECT user_id, degree, coalesce(share, 0) AS betweenness, n_parts, n_cut_off, n_parted_pairs
FROM degrees JOIN losses USING (user_id) LEFT JOIN through USING (user_id)"""

USER_TWIN_CLASSES = f"""WITH {_GRAPH},
circles AS (SELECT user_id, list_sort(list_append(list(neighbour), user_id)) AS circle FROM arcs GROUP BY 1),
classes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY circle) AS leader, count(*) OVER (PARTITION BY circle) AS n_twins
    FROM circles)
SELECT own.*, count(*) AS degree, count(DISTINCT far.leader) FILTER (far.leader <> own.leader) AS n_linked_classes
FROM arcs JOIN classes own USING (user_id) JOIN classes far ON far.user_id = neighbour GROUP BY ALL"""

# Prefix user and business ids with the year so that all yearly graphs are processed together as disjoint subgraphs.
COMMUNITY_EVOLUTION = f"""WITH dated AS (
    SELECT user_id, business_id, date[:4] AS year FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND regexp_matches(date, '^[0-9]{{4}}')),
years AS (SELECT year, lag(year) OVER (ORDER BY year) AS before FROM dated GROUP BY year),
visited AS (
    SELECT DISTINCT years.year || user_id AS user_id, years.year || business_id AS business_id
    FROM dated JOIN years ON dated.year <= years.year),
{_ARCS}, {_COMMUNITY_MEMBERS},
flows AS (
    SELECT now.community, earlier.community[5:] AS source, count(*) AS n
    FROM members now JOIN years ON year = now.user_id[:4]
    LEFT JOIN members earlier ON earlier.user_id = before || now.user_id[5:] GROUP BY ALL)
SELECT community[:4]::INT AS year, community[5:] AS community, sum(n)::BIGINT AS size,
       coalesce(sum(n) FILTER (source IS NULL), 0)::BIGINT AS n_new, count(source) AS n_sources,
       first(source ORDER BY n DESC, source) FILTER (source IS NOT NULL) AS predecessor,
       coalesce(max(n) FILTER (source IS NOT NULL), 0) AS n_shared
FROM flows GROUP BY flows.community"""
