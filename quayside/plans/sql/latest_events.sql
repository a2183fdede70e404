-- uses: newest_events
SELECT
    company.orgnr,
    vessel.summary AS latest_vessel_event, vessel.valid_time AS latest_vessel_event_ts,
    roles.summary AS latest_roller_event, roles.valid_time AS latest_roller_event_ts,
    registry.summary AS latest_enheter_event, registry.valid_time AS latest_enheter_event_ts,
    notice.summary AS latest_kunngj_event, notice.valid_time AS latest_kunngj_event_ts,
    (notice.orgnr IS NOT NULL)::bigint AS kunngj_count_60d
FROM (SELECT DISTINCT orgnr FROM newest_events) company
LEFT JOIN (FROM newest_events WHERE data_source = 'fiskeridir_vessel') vessel USING (orgnr)
LEFT JOIN (FROM newest_events WHERE data_source = 'roller') roles USING (orgnr)
LEFT JOIN (FROM newest_events WHERE data_source = 'enheter') registry USING (orgnr)
LEFT JOIN (FROM newest_events WHERE data_source = 'kunngjoring') notice USING (orgnr)
