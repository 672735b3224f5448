-- Cell averages of kept quotes with modal CPC and the disclosure flag.
-- uses: kept_quotes, modal_cpc
SELECT c.module, c.period, c.muni_code, c.dept_code, c.dept_name, c.muni_name, c.product_group,
       c.product, mc.cpc, c.n_quotes, c.price_sum,
       CAST(c.price_sum AS DOUBLE) / c.n_quotes AS mean_price, c.min_price, c.max_price,
       coalesce(c.n_quotes >= m.min_n, false) AS published
FROM (
    SELECT module, period, muni_code, product_group, product,
           any_value(dept_code) AS dept_code, any_value(dept_name) AS dept_name,
           any_value(muni_name) AS muni_name,
           count(*) AS n_quotes, sum(price) AS price_sum, min(price) AS min_price, max(price) AS max_price
    FROM kept_quotes
    GROUP BY module, period, muni_code, product_group, product
) c
LEFT JOIN modal_cpc mc USING (module, period, product)
LEFT JOIN survey_modules m USING (module)
