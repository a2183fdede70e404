-- uses: weighed_lines
WITH days AS (SELECT fartoy_id, siste_fangstdato AS day, sum(rundvekt) AS kg FROM weighed_lines GROUP BY ALL)
SELECT
    a.fartoy_id, a.day AS catch_date, a.kg AS day_kg,
    sum(b.kg) FILTER (a.day - b.day < 30) AS kg_30d,
    sum(b.kg) FILTER (a.day - b.day < 365) AS kg_365d,
    sum(b.kg) FILTER (year(a.day) = year(b.day)) AS ytd_kg
FROM days a JOIN days b ON a.fartoy_id = b.fartoy_id AND b.day <= a.day
GROUP BY ALL
