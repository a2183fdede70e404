-- uses: catch_with_prior_year
SELECT
    fartoy_id, orgnr, catch_tonnes, prior_catch,
    if(prior_catch > 0, round((catch_tonnes - prior_catch) * 100 / prior_catch, 1), NULL) AS yoy_catch_pct
FROM catch_with_prior_year
