-- uses: largest_report_files
SELECT DISTINCT mmsino, callsign FROM nsr JOIN largest_report_files USING (file_date) WHERE callsign IS NOT NULL
