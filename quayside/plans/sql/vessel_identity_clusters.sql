WITH RECURSIVE links(holder, sign) AS (
    SELECT 'v:' || vessel_id, 'c:' || nullif(upper(trim(radio_call_sign, ' ')), '') FROM fartoy
    UNION
    SELECT 'm:' || mmsino, 'c:' || nullif(upper(trim(callsign, ' ')), '') FROM nsr
),
edges(node, neighbour) AS (SELECT holder, sign FROM links UNION SELECT sign, holder FROM links),
reach(origin, node) AS (
    SELECT node, node FROM edges WHERE node IS NOT NULL
    UNION
    SELECT origin, neighbour FROM reach JOIN edges USING (node) WHERE origin < neighbour
)
SELECT *, count(*) OVER together AS n_nodes, count(*) FILTER (node LIKE 'v:%') OVER together AS n_vessels
FROM (SELECT node, min(origin) AS cluster_id FROM reach GROUP BY ALL)
WINDOW together AS (PARTITION BY cluster_id)
