-- uses: borrower_debt, financial_trends
SELECT
    borrower_debt.*, if(total_nok > 0, focal_nok / total_nok, NULL) AS focal_share,
    if(total_assets_knok > 0, total_nok / (1000 * total_assets_knok), NULL) AS secured_to_assets
FROM borrower_debt LEFT JOIN (FROM financial_trends WHERE year = 2024) USING (orgnr)
