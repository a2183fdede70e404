SELECT
    fartoy_id, fangstar, count(*) AS n_lines,
    try_cast(regexp_extract(fartoy_id, '^\s*[-+]?[0-9]+\s*$') AS bigint) AS vessel_id,
    try_cast(regexp_extract(fangstar, '^ *[0-9]{4} *$') AS int) AS year
FROM fangstdata
GROUP BY ALL
