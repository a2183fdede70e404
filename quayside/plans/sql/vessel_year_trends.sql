-- uses: weighed_lines
WITH spine AS (
    SELECT fartoy_id, unnest(range(min(year), 2026))::int AS year
    FROM weighed_lines WHERE year BETWEEN 2020 AND 2025 GROUP BY fartoy_id
),
totals AS (
    SELECT fartoy_id, year, ifnull(sum(rundvekt), 0) / 1000 AS tonnes, count(DISTINCT siste_fangstdato) AS landing_days
    FROM spine LEFT JOIN weighed_lines USING (fartoy_id, year)
    GROUP BY ALL
)
SELECT
    *, lag(tonnes) OVER by_year AS prior_tonnes,
    if(prior_tonnes > 0, 100 * (tonnes - prior_tonnes) / prior_tonnes, NULL) AS yoy_catch_pct,
    avg(tonnes) OVER (by_year ROWS 2 PRECEDING) AS mean_3y_tonnes
FROM totals
WINDOW by_year AS (PARTITION BY fartoy_id ORDER BY year)
