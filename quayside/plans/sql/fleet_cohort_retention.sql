WITH active AS (
    SELECT fartoy_id, year(siste_fangstdato)::int AS year, max(lengdegruppe) AS longest
    FROM fangstdata WHERE fartoy_id IS NOT NULL AND siste_fangstdato IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT DISTINCT ON (fartoy_id) fartoy_id, year AS cohort_year, longest AS length_group FROM active ORDER BY year
),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_year, length_group) AS cohort_size FROM starts)
SELECT
    cohort_year, length_group, a.year, cohort_size, count(*) AS n_active,
    count(*) FILTER (a.year > cohort_year AND b.year IS NULL) AS n_returned, n_active / cohort_size AS retention
FROM cohorts JOIN active a USING (fartoy_id) LEFT JOIN active b ON b.fartoy_id = a.fartoy_id AND b.year = a.year - 1
GROUP BY cohort_year, length_group, a.year, cohort_size
