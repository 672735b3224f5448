-- Enriched quotes that are the first occurrence of their duplicate key.
-- uses: enrich_quotes
SELECT * EXCLUDE (kept_row_id)
FROM (
    SELECT *, min(row_id) OVER (PARTITION BY module, period, muni_code, source, informant, cpc, article,
                                brand, registry, unit_spec, characteristic, price) AS kept_row_id
    FROM enrich_quotes
)
WHERE row_id = kept_row_id
