-- The gap review with one row per candidate and lists over all months of its module.
-- uses: gap_candidates, series_id, last_price_per_month
SELECT c.line_no, c.module, c.period, s.series_id, c.muni_code, c.source, c.article, c.incident, c.current_price,
       coalesce(list(a.price_month ORDER BY a.price_month DESC) FILTER (WHERE a.price_month IS NOT NULL), []) AS ref_months,
       coalesce(list(h.price ORDER BY a.price_month DESC) FILTER (WHERE a.price_month IS NOT NULL), []) AS ref_prices,
       coalesce(list((c.current_price / nullif(h.price, 0) - 1) * 100 ORDER BY a.price_month DESC) FILTER (WHERE a.price_month IS NOT NULL), []) AS changes
FROM gap_candidates c
JOIN series_id s ON s.source_table = 'reviewed_outliers' AND s.line_no = c.line_no
LEFT JOIN (SELECT DISTINCT module, price_month FROM last_price_per_month) a ON a.module = c.module AND a.price_month <> c.period
LEFT JOIN last_price_per_month h ON h.module = c.module AND h.series_id = s.series_id AND h.price_month = a.price_month
GROUP BY ALL
