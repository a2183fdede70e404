-- uses: current_liens
SELECT DISTINCT a.orgnr, b.orgnr AS partner FROM current_liens a JOIN current_liens b USING (dokumentnummer)
