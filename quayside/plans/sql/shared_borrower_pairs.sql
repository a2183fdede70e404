-- uses: current_liens
WITH books AS (
    SELECT creditor_id, list(DISTINCT orgnr) AS borrowers, list(DISTINCT dokumentnummer) AS liens
    FROM current_liens GROUP BY ALL
)
SELECT
    a.creditor_id AS creditor_a, b.creditor_id AS creditor_b,
    len(list_intersect(a.borrowers, b.borrowers)) AS n_shared,
    len(list_intersect(a.liens, b.liens)) AS n_joint_liens,
    n_shared / len(list_distinct(a.borrowers || b.borrowers)) AS overlap
FROM books a JOIN books b ON a.creditor_id < b.creditor_id
WHERE n_shared > 0
