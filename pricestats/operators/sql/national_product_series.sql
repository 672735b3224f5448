-- Monthly national series per product from published market means.
-- uses: cell_averages
WITH s AS (
    SELECT module, product, period, count(*) AS n_markets, avg(mean_price) AS mean_of_means
    FROM cell_averages WHERE published GROUP BY ALL
)
SELECT s.module, s.product, s.period, s.n_markets, s.mean_of_means, p.mean_of_means AS prev_mean_of_means,
       (s.mean_of_means / p.mean_of_means - 1) * 100 AS change_pct
FROM s
LEFT JOIN survey_modules m USING (module)
LEFT JOIN s p ON p.module = s.module AND p.product = s.product
             AND p.period = CAST(s.period - to_months(coalesce(m.step_months, 1)) AS DATE)
