SELECT
    snapshot_date, municipality_code, count(*) AS n_vessels, count(DISTINCT orgnr) AS n_owners,
    sum(engine_power_kw) AS total_power_kw, sum(tonnage_gt) AS total_gt,
    median(year(snapshot_date) - build_year) FILTER (build_year > 0 AND build_year <= year(snapshot_date))
        AS median_age,
    count(rebuild_year) AS n_rebuilt
FROM fartoy
GROUP BY ALL
