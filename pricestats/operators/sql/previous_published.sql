-- Published cells pooled over groups, keyed by the period they are compared with.
-- uses: cell_averages
SELECT c.module, CAST(c.period + to_months(coalesce(m.step_months, 1)) AS DATE) AS period,
       c.muni_code, c.product, sum(c.price_sum) AS prev_sum, sum(c.n_quotes) AS prev_n
FROM cell_averages c
LEFT JOIN survey_modules m USING (module)
WHERE c.published
GROUP BY ALL
