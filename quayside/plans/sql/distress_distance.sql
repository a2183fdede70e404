-- uses: joint_debtors, financial_trends
WITH RECURSIVE reach(orgnr, n_steps, nearest_distressed) USING KEY (orgnr) AS (
    SELECT orgnr, 0, orgnr
    FROM financial_trends SEMI JOIN joint_debtors USING (orgnr)
    WHERE year = 2024 AND equity_knok < 0
    UNION ALL
    SELECT partner, min(n_steps) + 1, min(nearest_distressed)
    FROM reach JOIN joint_debtors USING (orgnr)
    WHERE partner NOT IN (SELECT orgnr FROM recurring.reach)
    GROUP BY partner
)
SELECT * FROM reach
