SELECT DISTINCT mmsino, callsign FROM nsr WHERE callsign IS NOT NULL
