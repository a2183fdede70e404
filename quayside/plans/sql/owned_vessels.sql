-- uses: current_register
SELECT * FROM current_register WHERE orgnr IS NOT NULL
