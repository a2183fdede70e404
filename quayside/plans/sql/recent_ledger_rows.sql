SELECT * FROM ledger QUALIFY dense_rank() OVER (ORDER BY file_date DESC) <= 60
