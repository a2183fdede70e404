SELECT * FROM fartoy WHERE snapshot_date = (SELECT max(snapshot_date) FROM fartoy)
