-- uses: catch_agg
WITH owners AS (
    SELECT year, length_group, orgnr, sum(catch_value_knok) AS knok
    FROM catch_agg WHERE orgnr IS NOT NULL AND catch_value_knok > 0 GROUP BY ALL
),
listed AS (SELECT year, length_group, list(knok ORDER BY knok DESC) AS amounts FROM owners GROUP BY ALL)
SELECT
    year, length_group, len(amounts) AS n_owners, list_sum(amounts) AS total_knok,
    list_sum(amounts[:10]) / total_knok AS top10_share,
    list_sum([x * x FOR x IN amounts]) / total_knok ** 2 AS hhi,
    list_sum([list_sum([abs(x - y) FOR y IN amounts]) FOR x IN amounts]) / (2 * n_owners * total_knok) AS gini
FROM listed
