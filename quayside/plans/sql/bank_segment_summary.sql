-- uses: catch_agg, company_lending
WITH totals AS (
    SELECT
        year, length_group, bank_segment, count(DISTINCT fartoy_id) AS n_vessels, count(DISTINCT orgnr) AS n_owners,
        ifnull(sum(catch_tonnes), 0) AS catch_tonnes, sum(catch_value_knok) AS catch_value_knok
    FROM catch_agg LEFT JOIN company_lending USING (orgnr)
    WHERE orgnr IS NOT NULL
    GROUP BY ALL
)
SELECT *, catch_value_knok / nullif(sum(catch_value_knok) OVER (PARTITION BY year, length_group), 0) AS value_share
FROM totals
