-- For every module and report period, its four latest periods with quotes as slots 5 to 2.
-- uses: enriched_periods
SELECT r.module, r.period AS report_period, p.period, CAST(5 - (r.pos - p.pos) AS INTEGER) AS slot
FROM enriched_periods r
JOIN enriched_periods p ON p.module = r.module AND p.pos BETWEEN r.pos - 3 AND r.pos
