-- The municipal price report with each row's place in the folder of its group.
-- uses: municipal_price_report
SELECT module, period, product_group,
       row_number() OVER (PARTITION BY module, period, product_group
           ORDER BY dept_name NULLS LAST, muni_name NULLS LAST, product NULLS LAST, muni_code NULLS LAST) AS position,
       dept_code, dept_name, muni_code, muni_name, market, cpc, product, prev_mean, mean_price, change_pct, coverage, trend
FROM municipal_price_report
