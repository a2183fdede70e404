-- uses: tracked_events
WITH newest AS (
    SELECT DISTINCT ON (orgnr, data_source) * EXCLUDE (file_date)
    FROM tracked_events
    ORDER BY valid_time DESC NULLS LAST, summary DESC NULLS LAST
)
SELECT * FROM newest PIVOT (
    max(summary) AS event, max(valid_time) AS event_ts
    FOR data_source IN (
        'fiskeridir_vessel' AS latest_vessel, 'roller' AS latest_roller,
        'enheter' AS latest_enheter, 'kunngjoring' AS latest_kunngj
    )
)
