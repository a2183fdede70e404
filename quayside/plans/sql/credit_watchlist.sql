-- uses: bank_segments, current_register, catch_agg, financial_trends, latest_events
WITH earned AS (
    SELECT
        orgnr, sum(catch_value_knok) FILTER (year = 2023) AS earlier,
        ifnull(sum(catch_value_knok) FILTER (year = 2024), 0) AS later
    FROM catch_agg GROUP BY ALL
)
SELECT
    orgnr, dnb_belop,
    ifnull(earlier > 0 AND 2 * later < earlier, false) AS value_drop,
    ifnull(net_income_knok < 0, false) AS made_loss,
    ifnull(equity_knok < 0, false) AS negative_equity,
    ifnull(kunngj_count_60d = 1, false) AS announced,
    value_drop::int + made_loss::int + negative_equity::int + announced::int AS n_signals
FROM bank_segments
SEMI JOIN current_register USING (orgnr)
LEFT JOIN earned USING (orgnr)
LEFT JOIN (FROM financial_trends WHERE year = 2024) USING (orgnr)
LEFT JOIN latest_events USING (orgnr)
WHERE is_dnb = 1 AND n_signals > 0
