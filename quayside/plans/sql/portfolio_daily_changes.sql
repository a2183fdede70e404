-- uses: lien_creditors, segment_labels
WITH sides AS (
    SELECT snapshot_date AS day, row_number() OVER (ORDER BY snapshot_date DESC) AS age
    FROM fartoy GROUP BY snapshot_date QUALIFY age <= 2
),
lending AS (
    SELECT
        age, orgnr, bool_or(is_focal)::int AS is_dnb, bool_or(is_other)::int AS is_other_bank,
        sum(if(is_focal, amount_nok, 0))::bigint AS dnb_belop
    FROM sides JOIN lien_creditors ON snapshot_date IS NULL OR snapshot_date <= day
    GROUP BY ALL
),
held AS (
    SELECT age, vessel_id, orgnr, bank_segment, dnb_belop
    FROM fartoy JOIN sides ON snapshot_date = day
    LEFT JOIN lending USING (age, orgnr)
    LEFT JOIN segment_labels USING (is_dnb, is_other_bank)
    WHERE orgnr IS NOT NULL
)
SELECT
    vessel_id, CASE WHEN a.age IS NULL THEN 'added' WHEN b.age IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    a.orgnr AS old_orgnr, b.orgnr AS new_orgnr, a.bank_segment AS old_segment, b.bank_segment AS new_segment,
    a.dnb_belop AS old_dnb_belop, b.dnb_belop AS new_dnb_belop
FROM (FROM held WHERE age = 2) a FULL JOIN (FROM held WHERE age = 1) b USING (vessel_id)
WHERE a.orgnr IS DISTINCT FROM b.orgnr
    OR a.bank_segment IS DISTINCT FROM b.bank_segment
    OR a.dnb_belop IS DISTINCT FROM b.dnb_belop
