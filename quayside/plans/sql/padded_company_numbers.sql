SELECT offentlignr, count(*) AS n_rows, left(printf('%09d', round_even(offentlignr, 0)::bigint), 9) AS orgnr
FROM finstat
GROUP BY offentlignr
