-- uses: landings_in_scope
SELECT *, try_cast(fangstar AS int) AS year, radiokallesignal_seddel AS callsign
FROM landings_in_scope
WHERE regexp_full_match(fangstar, ' *202[0-5] *')
