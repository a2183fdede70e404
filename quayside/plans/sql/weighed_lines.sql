SELECT *, year(siste_fangstdato)::int AS year
FROM fangstdata
WHERE fartoy_id IS NOT NULL AND siste_fangstdato IS NOT NULL AND rundvekt > 0
