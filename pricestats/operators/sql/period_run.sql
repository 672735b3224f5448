-- Compared cells of each module's latest due period with quotes.
-- uses: compare_cells
SELECT c.module, c.period, c.muni_code, c.product_group, c.product, c.cpc, c.n_quotes, c.mean_price,
       c.prev_mean, c.change_pct, c.trend
FROM compare_cells c
WHERE c.period = (SELECT max(q.period) FROM price_quotes q JOIN survey_modules m USING (module)
                  WHERE q.module = c.module AND list_contains(m.active_months, month(q.period)))
