SELECT file_year, status, count(*) AS n_lines, sum(rundvekt) AS total_kg
FROM (
    SELECT *,
        CASE
            WHEN NOT regexp_full_match(ifnull(fangstar, ''), ' *[0-9]{4} *') THEN 'bad_year'
            WHEN trim(ifnull(fartoy_id, ''), ' ') = '' THEN 'no_vessel'
            WHEN siste_fangstdato IS NULL THEN 'no_date'
            WHEN ifnull(rundvekt, 0) <= 0 THEN 'bad_weight'
            WHEN fangstverdi < 0 THEN 'negative_value'
            WHEN row_number() OVER (PARTITION BY line) = 1 THEN 'ok'
            ELSE 'repeat'
        END AS status
    FROM fangstdata line
)
GROUP BY ALL
