-- uses: parsed_liens
SELECT
    * EXCLUDE (roles),
    ifnull(
        holder_id IN ('984851006', '816521432', '920953743', '858043042', '985621551', '914782007')
        OR contains(lower(holder_name), 'dnb'),
        false
    ) AS is_focal,
    NOT is_focal AND holder_id IS NOT NULL AND holder_name IS NOT NULL AS is_other
FROM (SELECT *, generate_subscripts(roles, 1)::int AS role_no, unnest(roles, recursive := true) FROM parsed_liens)
WHERE role_group = 'rollegruppe.rett'
