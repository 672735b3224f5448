-- Stored histories of all report periods: the quotes of the four latest periods.
-- uses: latest_four_periods, enrich_quotes
SELECT s.module, s.report_period, q.row_id, q.period, CAST(month(q.period) AS INTEGER) AS month_num,
       q.cpc, q.source, q.product, q.price
FROM latest_four_periods s
JOIN enrich_quotes q ON q.module = s.module AND q.period = s.period
