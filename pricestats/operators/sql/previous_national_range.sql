-- Per due period and product, mean, min and max of the previous period's published market means.
-- uses: cell_averages, due_calendar
SELECT r.module, r.period, r.product, r.prev_mean, r.prev_min, r.prev_max
FROM (
    SELECT c.module, CAST(c.period + to_months(coalesce(m.step_months, 1)) AS DATE) AS period, c.product,
           avg(c.mean_price) AS prev_mean, min(c.mean_price) AS prev_min, max(c.mean_price) AS prev_max
    FROM cell_averages c LEFT JOIN survey_modules m USING (module)
    WHERE c.published
    GROUP BY ALL
) r
JOIN due_calendar d USING (module, period)
