-- uses: snapshot_steps
WITH dated AS (FROM fartoy JOIN snapshot_steps USING (snapshot_date)),
compared AS (
    SELECT
        ifnull(b.vessel_id, a.vessel_id) AS vessel_id,
        ifnull(b.snapshot_date, a.next_date) AS snapshot_date,
        CASE WHEN a.vessel_id IS NULL THEN 'added' WHEN b.vessel_id IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(',',
            if(a.build_year IS DISTINCT FROM b.build_year, 'build_year', NULL),
            if(a.engine_power_kw IS DISTINCT FROM b.engine_power_kw, 'engine_power_kw', NULL),
            if(a.length IS DISTINCT FROM b.length, 'length', NULL),
            if(a.municipality_code IS DISTINCT FROM b.municipality_code, 'municipality_code', NULL),
            if(a.name IS DISTINCT FROM b.name, 'name', NULL),
            if(a.orgnr IS DISTINCT FROM b.orgnr, 'orgnr', NULL),
            if(a.radio_call_sign IS DISTINCT FROM b.radio_call_sign, 'radio_call_sign', NULL),
            if(a.rebuild_year IS DISTINCT FROM b.rebuild_year, 'rebuild_year', NULL),
            if(a.tonnage_gt IS DISTINCT FROM b.tonnage_gt, 'tonnage_gt', NULL)
        ) END AS changed_columns,
        a.orgnr AS old_orgnr, b.orgnr AS new_orgnr
    FROM (FROM dated WHERE next_date IS NOT NULL) a
    FULL JOIN (FROM dated WHERE previous_date IS NOT NULL) b
        ON a.vessel_id = b.vessel_id AND a.next_date = b.snapshot_date
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
