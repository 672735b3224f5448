-- Enriched quotes marked as first occurrence or duplicate of their key.
-- uses: enrich_quotes
SELECT row_id, module, period, row_id <> kept_row_id AS is_duplicate, kept_row_id
FROM (
    SELECT row_id, module, period,
           min(row_id) OVER (PARTITION BY module, period, muni_code, source, informant, cpc, article,
                             brand, registry, unit_spec, characteristic, price) AS kept_row_id
    FROM enrich_quotes
)
