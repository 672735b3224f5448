-- Distinct periods with enriched quotes, numbered in date order per module.
-- uses: enrich_quotes
SELECT module, period, row_number() OVER (PARTITION BY module ORDER BY period) AS pos
FROM (SELECT DISTINCT module, period FROM enrich_quotes)
