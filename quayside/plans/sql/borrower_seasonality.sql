-- uses: bank_segments, current_register
WITH months AS (
    SELECT orgnr, month(siste_fangstdato)::int AS month, sum(fangstverdi) AS nok
    FROM fangstdata JOIN current_register ON vessel_id::text = fartoy_id
    WHERE fangstverdi > 0 AND year(siste_fangstdato) = 2024
    GROUP BY ALL
),
seasons AS (
    SELECT
        orgnr, sum(nok) AS income_nok, count(*) AS active_months, first(month ORDER BY nok DESC, month) AS peak_month,
        max(nok) / sum(nok) AS peak_share, list(month) AS active
    FROM months GROUP BY ALL
)
SELECT
    orgnr, dnb_belop, n_vessels, income_nok, active_months, peak_month, peak_share,
    list_max([list_min([(b - a + 11) % 12 FOR b IN active]) FOR a IN active]) AS longest_dry_months
FROM bank_segments
JOIN (SELECT orgnr, count(*) AS n_vessels FROM current_register GROUP BY ALL) USING (orgnr)
JOIN seasons USING (orgnr)
WHERE is_dnb = 1
