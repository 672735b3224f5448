-- Count, range, mean and coefficient of variation of kept quotes per cell and CPC.
-- uses: kept_quotes
SELECT module, period, muni_code, any_value(dept_name) AS dept_name, any_value(muni_name) AS muni_name,
       product_group, product, cpc, count(*) AS n_quotes, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS mean_price,
       CASE WHEN count(*) >= 2 THEN stddev_samp(CAST(price AS DOUBLE)) / avg(CAST(price AS DOUBLE)) * 100 END AS cv
FROM kept_quotes
GROUP BY module, period, muni_code, product_group, product, cpc
