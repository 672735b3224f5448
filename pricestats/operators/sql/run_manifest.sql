-- Row counts at every stage of the flow per module and period.
-- uses: raw_quote_fields, clean_quotes, enrich_quotes, unmatched_quotes, kept_quotes, cell_averages, outlier_review_codes, compare_cells
WITH keys AS (SELECT DISTINCT module, period FROM price_quotes),
counts AS (
    SELECT module, period, 'raw' AS measure, count(*) AS value FROM price_quotes GROUP BY ALL
    UNION ALL SELECT module, period, 'rejected_status', count(*) FROM raw_quote_fields WHERE NOT status_ok GROUP BY ALL
    UNION ALL SELECT module, period, 'rejected_price', count(*) FROM raw_quote_fields WHERE status_ok AND NOT price_ok GROUP BY ALL
    UNION ALL SELECT module, period, 'clean', count(*) FROM clean_quotes GROUP BY ALL
    UNION ALL SELECT module, period, 'unmatched_' || reason, count(*) FROM unmatched_quotes GROUP BY ALL
    UNION ALL SELECT module, period, 'enriched', count(*) FROM enrich_quotes GROUP BY ALL
    UNION ALL SELECT module, period, 'duplicates', count(*) FROM enrich_quotes
              WHERE row_id NOT IN (SELECT row_id FROM kept_quotes) GROUP BY ALL
    UNION ALL SELECT module, period, 'kept', count(*) FROM kept_quotes GROUP BY ALL
    UNION ALL SELECT module, period, 'cells', count(*) FROM cell_averages GROUP BY ALL
    UNION ALL SELECT module, period, 'published', count(*) FROM cell_averages WHERE published GROUP BY ALL
    UNION ALL SELECT module, period, 'suppressed', count(*) FROM cell_averages WHERE NOT published GROUP BY ALL
    UNION ALL SELECT module, period, 'review_' || review_code, count(*) FROM outlier_review_codes GROUP BY ALL
    UNION ALL SELECT module, period, CASE trend WHEN 'Positiva' THEN 'up' WHEN 'Negativa' THEN 'down'
                                                WHEN 'Estable' THEN 'stable' ELSE 'nd' END, count(*)
              FROM compare_cells GROUP BY ALL
    UNION ALL SELECT module, period, 'municipalities', count(DISTINCT muni_code) FROM enrich_quotes GROUP BY ALL
    UNION ALL SELECT c.module, c.period, 'omitted_cells', count(*) FROM cell_averages c JOIN survey_modules m USING (module)
              WHERE c.published AND NOT list_contains(m.report_groups, c.product_group) GROUP BY ALL
),
measures AS (
    SELECT unnest(['raw', 'rejected_status', 'rejected_price', 'clean', 'unmatched_geography', 'unmatched_group',
                   'unmatched_product', 'enriched', 'duplicates', 'kept', 'cells', 'published', 'suppressed',
                   'review_0', 'review_1', 'review_2', 'review_3', 'up', 'down', 'stable', 'nd', 'municipalities',
                   'omitted_cells']) AS measure
)
SELECT k.module, k.period, m.measure, coalesce(sum(c.value), 0)::BIGINT AS value
FROM keys k CROSS JOIN measures m
LEFT JOIN counts c ON c.module = k.module AND c.period = k.period AND c.measure = m.measure
GROUP BY k.module, k.period, m.measure
