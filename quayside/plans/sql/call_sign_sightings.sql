SELECT radio_call_sign AS callsign, snapshot_date AS seen, vessel_id, NULL::bigint AS mmsino FROM fartoy
UNION ALL
SELECT callsign, file_date, NULL, mmsino FROM nsr
