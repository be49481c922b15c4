"""SQL equivalents of the identity graph jobs."""

from duebook.plans.common_sql import (
    APPLY_FEED_CTES,
    CLUSTERS_CTES,
    GRAPH_CTES,
    accounts,
    links,
    cluster_members_ctes,
)

IDENTITY_IDENTIFIERS = f"""
WITH {accounts()}
SELECT uid AS node_uid, node_type, node_id, id_type, sha256(id_value) AS id_hash
FROM held JOIN accounts USING (uid)
"""

IDENTIFIER_ENTROPY = f"""
WITH {accounts()}, counted AS (
    SELECT id_type AS attribute, count(*) AS k, k / sum(k) OVER (PARTITION BY id_type) AS p
    FROM (
        SELECT * FROM held
        UNION ALL SELECT uid, 'dob', dob FROM accounts
        UNION ALL SELECT uid, 'region', region FROM accounts
    )
    WHERE id_value <> '' GROUP BY id_type, id_value
)
SELECT attribute, CAST(coalesce(sum(k), 0) AS BIGINT) AS holdings, count(k) AS distinct_values,
    count(*) FILTER (k > 1) AS shared_values, coalesce(max(k), 0) AS max_holders,
    CAST(coalesce(sum(k * (k - 1) // 2), 0) AS BIGINT) AS colliding_pairs,
    coalesce(-sum(p * log2(p)), 0) AS entropy_bits
FROM (SELECT unnest(['email', 'tax_id', 'card', 'bank', 'dob', 'region']) AS attribute)
LEFT JOIN counted USING (attribute) GROUP BY attribute
"""

IDENTITY_EDGES = f"""
WITH {GRAPH_CTES}
SELECT a.node_type AS source_type, a.node_id AS source_id, a.uid AS source_uid,
    b.node_type AS target_type, b.node_id AS target_id, b.uid AS target_uid
FROM links JOIN accounts a ON a.uid = source JOIN accounts b ON b.uid = target
"""

IDENTITY_HUB_LINKS = f"""
WITH {accounts()}
SELECT uid AS node_uid, sha256(sha256(id_value) || id_type) AS hub, id_type,
    count(*) OVER (PARTITION BY id_type, id_value) AS holders
FROM held QUALIFY holders > 1
"""

IDENTITY_COMPONENTS = (
    f"WITH RECURSIVE {cluster_members_ctes()} SELECT * EXCLUDE (uid) FROM members"
)


def _connected_components_ctes(edges_cte: str = "links") -> str:
    return f"""reach(origin, uid) AS (
    SELECT uid, uid FROM accounts
    UNION
    SELECT origin, target FROM reach JOIN {edges_cte} ON source = uid
), connected AS (
    SELECT uid, node_type, node_id, min(origin) AS component_id, count(*) AS component_size
    FROM reach JOIN accounts USING (uid) GROUP BY ALL
)"""


IDENTITY_COMPONENTS_EXACT = f"""
WITH RECURSIVE {GRAPH_CTES}, {_connected_components_ctes()} SELECT * EXCLUDE (uid) FROM connected
"""

IDENTITY_COMPONENTS_GUARDED = f"""
WITH RECURSIVE {accounts()}, flagged AS (
    SELECT *, count(*) OVER (PARTITION BY id_type, id_value) > 20 AS is_ignored FROM held
), kept AS (
    SELECT * FROM flagged WHERE NOT is_ignored
), {links("kept")}, {_connected_components_ctes()}
SELECT node_type, node_id, component_id, count(*) FILTER (is_ignored) AS ignored_identifiers
FROM connected LEFT JOIN flagged USING (uid) GROUP BY ALL
"""

IDENTITY_COMPONENTS_NORMALIZED = f"""
WITH RECURSIVE {accounts()}, respelt AS (
    SELECT uid, id_type, CASE id_type
        WHEN 'email' THEN translate(trim(id_value, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        WHEN 'tax_id' THEN translate(regexp_replace(id_value, '[ -]', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        ELSE id_value END AS id_value
    FROM held
), kept AS (
    SELECT * FROM respelt WHERE id_value <> ''
), {links("kept")}, {_connected_components_ctes()}
SELECT node_type, node_id, component_id FROM connected
"""

STRONG_LINK_COMPONENTS = f"""
WITH RECURSIVE {GRAPH_CTES}, strong AS (SELECT * FROM links WHERE kinds > 1), {_connected_components_ctes("strong")}
SELECT * EXCLUDE (uid) FROM connected WHERE component_size > 1
"""

DEVICE_LINKED_COMPONENTS = f"""
WITH RECURSIVE {accounts()}, seen AS (
    SELECT DISTINCT uid, 'seen ' || coalesce(signal, '') AS id_type, value AS id_value
    FROM device_sightings JOIN accounts USING (node_type, node_id) WHERE value <> ''
), extended AS (
    SELECT * FROM held UNION ALL SELECT * FROM seen
), {links("extended")}, {_connected_components_ctes()}
SELECT node_type, node_id, plain.component_id AS identity_component_id, connected.component_id,
    connected.component_size, CAST(0 AS BIGINT) AS ignored_identifiers
FROM connected JOIN ({IDENTITY_COMPONENTS_EXACT}) plain USING (node_type, node_id)
"""

IDENTITY_COMPONENTS_REFRESH = f"""
WITH RECURSIVE {APPLY_FEED_CTES}, {cluster_members_ctes()}, {cluster_members_ctes("new_")}
SELECT uid AS node_uid, a.component_id AS old_component_id, b.component_id AS new_component_id
FROM members a FULL JOIN new_members b USING (uid)
WHERE a.component_id IS DISTINCT FROM b.component_id
"""

HOP_LIMIT_SPLITS = f"""
WITH RECURSIVE {cluster_members_ctes()}, {_connected_components_ctes()}, placed AS (
    SELECT c.component_id, component_size, m.component_id AS cluster,
        count(*) OVER (PARTITION BY m.component_id) AS cluster_size
    FROM connected c JOIN members m USING (uid)
)
SELECT component_id, component_size, count(DISTINCT cluster) AS cluster_count,
    max(cluster_size) AS largest_cluster_size,
    count(*) FILTER (cluster_size = 1) AS stranded_accounts
FROM placed WHERE cluster_size < component_size GROUP BY ALL
"""

COMPONENT_SIZES = f"""
WITH RECURSIVE {cluster_members_ctes()}
SELECT component_id, count(*) AS cnt, count(*) FILTER (node_type = 'customer') AS num_customers,
    count(*) FILTER (node_type = 'merchant') AS num_merchants
FROM members GROUP BY ALL HAVING cnt > 1
"""

CLUSTER_LINK_EVIDENCE = f"""
WITH RECURSIVE {cluster_members_ctes()}
SELECT component_id, id_type, sha256(id_value) AS id_hash,
    count(*) FILTER (node_type = 'customer') AS customer_holders,
    count(*) FILTER (node_type = 'merchant') AS merchant_holders
FROM members JOIN held USING (uid) GROUP BY ALL HAVING count(*) > 1
"""

_INSIDE = f"""{CLUSTERS_CTES}, inner_links AS (
    SELECT source AS source_uid, target AS target_uid, a.component_id
    FROM links JOIN members a ON a.uid = source JOIN members b ON b.uid = target
    WHERE a.component_id = b.component_id
), degrees AS (
    SELECT m.*, count(target_uid) AS degree
    FROM members m LEFT JOIN inner_links ON source_uid = uid GROUP BY ALL
)"""

CLUSTER_SHAPES = f"""
WITH RECURSIVE {_INSIDE}
SELECT component_id, count(*) AS cluster_size, CAST(sum(degree) // 2 AS BIGINT) AS link_count,
    2 * link_count / (cluster_size * (cluster_size - 1)) AS density, max(degree) AS max_degree,
    CASE WHEN density = 1 THEN 'clique'
        WHEN link_count = cluster_size - 1 AND max_degree = link_count THEN 'star'
        ELSE 'other' END AS shape
FROM degrees GROUP BY component_id HAVING count(*) > 2
"""

LARGEST_CLUSTER_FIGURE = f"""
WITH RECURSIVE {_INSIDE}
SELECT uid AS node_uid, node_type, node_id, component_id,
    CASE node_type WHEN 'customer' THEN 'Customer ' ELSE 'Merchant ' END || node_id AS label,
    CASE node_type WHEN 'customer' THEN '#3498db' ELSE '#e74c3c' END AS color, degree
FROM degrees WHERE component_id = (
    SELECT component_id FROM clusters ORDER BY cluster_size DESC, component_id LIMIT 1
)
"""

MERCHANT_CLUSTER_FIGURE = f"""
WITH RECURSIVE {_INSIDE}
SELECT inner_links.* FROM inner_links JOIN shops USING (component_id) WHERE merchant_id = 51
"""

FRAUD_PROXIMITY = f"""
WITH RECURSIVE {cluster_members_ctes()}
SELECT a.node_type, a.node_id, hops, f.node_id AS nearest_fraud_id
FROM distances d JOIN accounts a USING (uid) JOIN accounts f ON f.uid = origin AND f.is_fraud
QUALIFY row_number() OVER (PARTITION BY d.uid ORDER BY hops, f.node_id) = 1
"""

# `merchant_link_paths` without the path column, since shortest paths are not always unique.
MERCHANT_DISTANCES = f"""
WITH RECURSIVE {cluster_members_ctes()}
SELECT m.node_id AS merchant_id, c.node_id AS customer_id, hops
FROM distances JOIN accounts c USING (uid) JOIN accounts m ON m.uid = origin
WHERE m.node_type = 'merchant' AND c.node_type = 'customer'
"""

# The exact counts that `approx_account_reach` estimates.
EXACT_ACCOUNT_REACH = f"""
WITH RECURSIVE {cluster_members_ctes()}
SELECT node_type, node_id, count(*) FILTER (hops <= 1) AS reach_1,
    count(*) FILTER (hops <= 2) AS reach_2, count(*) FILTER (hops <= 3) AS reach_3
FROM distances JOIN accounts USING (uid) GROUP BY ALL HAVING reach_1 > 1
"""

FRAUD_RISK_PROPAGATION = f"""
WITH RECURSIVE {accounts()}, scores AS (
    SELECT 0 AS step, uid, id_type, id_value, CAST(is_fraud AS DOUBLE) AS seed, seed AS score
    FROM held JOIN accounts USING (uid) QUALIFY count(*) OVER (PARTITION BY id_type, id_value) > 1
    UNION ALL
    SELECT step + 1, uid, id_type, id_value, seed,
        0.15 * seed + 0.85 * avg(heard) OVER (PARTITION BY uid)
    FROM (
        SELECT *, avg(score) OVER (PARTITION BY id_type, id_value) AS heard
        FROM scores WHERE step < 10
    )
)
SELECT node_type, node_id, min(score) AS risk_score
FROM scores JOIN accounts USING (uid) WHERE step = 10 GROUP BY ALL
"""
