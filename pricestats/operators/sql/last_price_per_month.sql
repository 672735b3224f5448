-- Last price in file order per module, series and month of the long history.
-- uses: series_id
SELECT h.module, s.series_id, h.price_month, arg_max(h.month_price, h.line_no) AS price
FROM price_history h
JOIN series_id s ON s.source_table = 'price_history' AND s.line_no = h.line_no
WHERE NOT (coalesce(h.muni_code, '') = '' AND coalesce(h.article, '') = ''
           AND coalesce(h.registry, '') = '' AND coalesce(h.unit_spec, '') = '')
  AND h.month_price IS NOT NULL AND h.price_month IS NOT NULL
GROUP BY h.module, s.series_id, h.price_month
