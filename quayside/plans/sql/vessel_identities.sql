-- uses: vessel_specifications
SELECT vessel_id, orgnr, vessel_name, callsign FROM vessel_specifications
