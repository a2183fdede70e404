-- uses: current_register
WITH announced AS (
    SELECT DISTINCT orgnr, valid_time::date AS announced_on
    FROM ledger SEMI JOIN current_register USING (orgnr)
    WHERE data_source = 'kunngjoring' AND valid_time IS NOT NULL
),
lines AS (
    SELECT orgnr, siste_fangstdato AS day, rundvekt
    FROM fangstdata JOIN current_register ON vessel_id::text = fartoy_id
    WHERE rundvekt > 0
)
SELECT
    orgnr, announced_on,
    ifnull(sum(rundvekt) FILTER (announced_on - day BETWEEN 1 AND 30), 0) AS kg_before,
    ifnull(sum(rundvekt) FILTER (day - announced_on BETWEEN 1 AND 30), 0) AS kg_after,
    count(DISTINCT day) FILTER (announced_on - day BETWEEN 1 AND 30) AS days_before,
    count(DISTINCT day) FILTER (day - announced_on BETWEEN 1 AND 30) AS days_after
FROM announced LEFT JOIN lines USING (orgnr)
GROUP BY ALL
