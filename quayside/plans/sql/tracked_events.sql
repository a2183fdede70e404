SELECT * FROM ledger
WHERE orgnr IS NOT NULL AND data_source IN ('fiskeridir_vessel', 'roller', 'enheter', 'kunngjoring', 'doffin')
