-- Rejected and unmatched quotes per module, period and reason once every quote has arrived.
-- uses: rejected_quotes, unmatched_quotes
SELECT module, period, reason, count(*) AS n_quotes
FROM (SELECT module, period, reason FROM rejected_quotes UNION ALL SELECT module, period, reason FROM unmatched_quotes)
GROUP BY ALL
