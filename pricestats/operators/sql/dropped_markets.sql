-- Markets and products published one survey step ago but not now, with the cause.
-- uses: cell_averages, previous_published, kept_quotes, raw_quote_fields, geography
WITH due AS (
    SELECT DISTINCT q.module, q.period FROM price_quotes q JOIN survey_modules m USING (module)
    WHERE list_contains(m.active_months, month(q.period))
),
kept AS (SELECT module, period, muni_code, product, count(*) AS n FROM kept_quotes GROUP BY ALL),
refused AS (
    SELECT r.module, r.period, r.c_muni AS muni_code, pc.product, count(*) AS n
    FROM raw_quote_fields r
    JOIN geography g ON g.code = r.c_muni
    JOIN group_catalog gc ON gc.article_key = r.c_key
    JOIN product_catalog pc ON pc.article_key = r.c_key
    WHERE NOT (r.status_ok AND r.price_ok)
    GROUP BY ALL
)
SELECT p.module, p.period, p.muni_code, p.product, CAST(p.period - to_months(coalesce(m.step_months, 1)) AS DATE) AS prev_period,
       CAST(p.prev_n AS BIGINT) AS prev_n_quotes, CAST(p.prev_sum AS DOUBLE) / p.prev_n AS prev_mean,
       coalesce(k.n, 0) AS n_kept, coalesce(x.n, 0) AS n_rejected,
       CASE WHEN k.n > 0 THEN 'suppressed' WHEN x.n > 0 THEN 'rejected' ELSE 'absent' END AS cause
FROM previous_published p
JOIN due USING (module, period)
LEFT JOIN survey_modules m USING (module)
LEFT JOIN kept k USING (module, period, muni_code, product)
LEFT JOIN refused x USING (module, period, muni_code, product)
WHERE NOT EXISTS (SELECT 1 FROM cell_averages c WHERE c.published AND c.module = p.module AND c.period = p.period
                  AND c.muni_code = p.muni_code AND c.product = p.product)
