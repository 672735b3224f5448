-- Published cells against the same market and product one module step back.
-- uses: cell_averages, previous_published
SELECT c.module, c.period, c.muni_code, c.product_group, c.product, c.cpc, c.n_quotes, c.mean_price,
       CAST(c.period - to_months(coalesce(m.step_months, 1)) AS DATE) AS prev_period,
       CAST(p.prev_sum AS DOUBLE) / p.prev_n AS prev_mean,
       (c.mean_price / (CAST(p.prev_sum AS DOUBLE) / p.prev_n) - 1) * 100 AS change_pct,
       CASE WHEN p.prev_sum IS NULL THEN 'n.d.'
            WHEN CAST(c.price_sum * 10000 AS HUGEINT) * p.prev_n > CAST(p.prev_sum * 10000 AS HUGEINT) * c.n_quotes THEN 'Positiva'
            WHEN CAST(c.price_sum * 10000 AS HUGEINT) * p.prev_n < CAST(p.prev_sum * 10000 AS HUGEINT) * c.n_quotes THEN 'Negativa'
            ELSE 'Estable' END AS trend
FROM cell_averages c
LEFT JOIN previous_published p USING (module, period, muni_code, product)
LEFT JOIN survey_modules m USING (module)
WHERE c.published
