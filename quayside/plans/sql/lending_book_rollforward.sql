-- uses: parsed_liens, lien_creditors
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH))::date
        AS month_start
    FROM losore
),
known AS (SELECT * FROM months JOIN parsed_liens ON ifnull(snapshot_date <= last_day(month_start), true)),
versions AS (
    SELECT DISTINCT ON (month_start, dokumentnummer) month_start, dokumentnummer, full_json
    FROM known SEMI JOIN (FROM known WHERE orgnr IS NOT NULL) USING (month_start, dokumentnummer)
    WHERE well_formed
    ORDER BY snapshot_date DESC NULLS LAST, full_json DESC
),
books AS (
    SELECT *, ifnull(amount_nok, 0) / count(*) OVER (PARTITION BY month_start, dokumentnummer) AS holding
    FROM (
        SELECT DISTINCT month_start, dokumentnummer, holder_id, amount_nok
        FROM versions JOIN lien_creditors USING (dokumentnummer, full_json)
    )
),
compared AS (
    SELECT month_start, dokumentnummer, holder_id, sum(now) AS now, sum(before) AS before
    FROM (
        SELECT month_start, dokumentnummer, holder_id, holding AS now, NULL AS before FROM books
        UNION ALL SELECT (month_start + INTERVAL 1 MONTH)::date, dokumentnummer, holder_id, NULL, holding FROM books
    ) SEMI JOIN months USING (month_start)
    GROUP BY 1, 2, 3
)
SELECT
    month_start,
    holder_id AS creditor_id,
    count(now) AS n_liens,
    ifnull(sum(before), 0) AS opening_nok,
    sum(if(before IS NULL, now, 0)) AS added_nok,
    sum(if(now IS NULL, before, 0)) AS removed_nok,
    sum(if(now > before, now - before, 0)) AS raised_nok,
    sum(if(now < before, before - now, 0)) AS lowered_nok,
    ifnull(sum(now), 0) AS closing_nok
FROM compared GROUP BY ALL
