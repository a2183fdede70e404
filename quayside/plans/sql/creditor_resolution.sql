-- uses: lien_creditors
WITH spellings AS (
    SELECT
        holder_id, holder_name, nullif(nfc_normalize(lower(trim(holder_name, ' '))), '') AS like_name,
        CASE WHEN is_focal THEN 'focal' WHEN is_other THEN 'other' ELSE 'neither' END AS stated_class,
        count(*) AS n_roles
    FROM lien_creditors GROUP BY ALL
),
identified AS (
    SELECT
        *,
        CASE WHEN holder_id IS NOT NULL THEN 'id' WHEN n_ids = 1 THEN 'name' WHEN n_ids > 1 THEN 'ambiguous'
            ELSE 'unknown' END AS method,
        coalesce(holder_id, if(n_ids = 1, only_id, NULL)) AS creditor_id
    FROM spellings LEFT JOIN (
        SELECT like_name, count(DISTINCT holder_id) AS n_ids, min(holder_id) AS only_id FROM spellings GROUP BY ALL
    ) USING (like_name)
),
usual AS (
    SELECT holder_id AS creditor_id, first(holder_name ORDER BY n_roles DESC, holder_name) AS usual_name
    FROM spellings WHERE like_name IS NOT NULL GROUP BY ALL
)
SELECT
    holder_id, holder_name, n_roles, method, creditor_id, coalesce(usual_name, holder_name) AS creditor_name,
    stated_class,
    CASE
        WHEN creditor_id IN ('984851006', '816521432', '920953743', '858043042', '985621551', '914782007')
            OR contains(lower(creditor_name), 'dnb') THEN 'focal'
        WHEN creditor_id IS NOT NULL AND creditor_name IS NOT NULL THEN 'other'
        ELSE 'neither'
    END AS resolved_class
FROM identified LEFT JOIN usual USING (creditor_id)
