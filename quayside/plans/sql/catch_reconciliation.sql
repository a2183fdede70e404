-- uses: counted_lines, current_register
WITH lines AS (
    SELECT
        year, ifnull(rundvekt, 0) / 1000 AS tonnes,
        EXISTS (FROM current_register WHERE radio_call_sign = callsign) AS matched,
        (SELECT count(orgnr) FROM current_register WHERE radio_call_sign = callsign) AS k
    FROM counted_lines
)
SELECT
    year, count(*) AS n_lines, sum(tonnes) AS landed_tonnes,
    sum(if(matched, 0, tonnes)) AS unmatched_tonnes,
    sum(if(matched AND k = 0, tonnes, 0)) AS ownerless_tonnes,
    sum(if(k > 0, tonnes, 0)) AS owned_tonnes,
    sum(greatest(k - 1, 0) * tonnes) AS overcounted_tonnes
FROM lines
GROUP BY ALL
