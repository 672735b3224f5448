-- Quotes of thematic modules outside 0.9 x previous minimum .. 1.1 x previous maximum, decided exactly.
-- uses: enrich_quotes, cell_averages, due_calendar
WITH bounds AS (
    SELECT c.module, CAST(c.period + to_months(coalesce(m.step_months, 1)) AS DATE) AS period, c.product,
           min(c.mean_price) AS prev_min, max(c.mean_price) AS prev_max,
           arg_min(c.price_sum, c.mean_price) AS lo_sum, arg_min(c.n_quotes, c.mean_price) AS lo_n,
           arg_max(c.price_sum, c.mean_price) AS hi_sum, arg_max(c.n_quotes, c.mean_price) AS hi_n
    FROM cell_averages c LEFT JOIN survey_modules m USING (module)
    WHERE c.published
    GROUP BY ALL
),
b AS (SELECT bounds.* FROM bounds JOIN due_calendar USING (module, period))
SELECT e.row_id, e.module, e.period, e.product, e.price, b.prev_min, b.prev_max,
       CASE WHEN CAST(e.price * 10000 AS HUGEINT) * b.lo_n * 10 < CAST(b.lo_sum * 10000 AS HUGEINT) * 9
              OR CAST(e.price * 10000 AS HUGEINT) * b.hi_n * 10 > CAST(b.hi_sum * 10000 AS HUGEINT) * 11
            THEN 'Revisar' ELSE 'OK' END AS flag
FROM enrich_quotes e
JOIN survey_modules m ON m.module = e.module AND m.thematic_review
LEFT JOIN b ON b.module = e.module AND b.period = e.period AND b.product = e.product
