-- uses: joint_debtors, borrower_debt
WITH RECURSIVE reach(origin, orgnr) AS (
    SELECT orgnr, orgnr FROM borrower_debt
    UNION
    SELECT origin, partner FROM reach JOIN joint_debtors USING (orgnr) WHERE origin < partner
)
SELECT
    orgnr, group_id, count(*) OVER together AS n_companies,
    sum(total_nok) OVER together AS group_total_nok, sum(focal_nok) OVER together AS group_focal_nok
FROM (SELECT orgnr, min(origin) AS group_id FROM reach GROUP BY ALL) JOIN borrower_debt USING (orgnr)
WINDOW together AS (PARTITION BY group_id)
