-- Every contract rule each clean quote breaks, with the offending value.
-- uses: clean_quotes
SELECT row_id, module, period, 'muni_code_null' AS rule, muni_code AS value FROM clean_quotes WHERE muni_code IS NULL
UNION ALL SELECT row_id, module, period, 'muni_code_length', muni_code FROM clean_quotes WHERE length(muni_code) <> 5
UNION ALL SELECT row_id, module, period, 'cpc_null', cpc FROM clean_quotes WHERE cpc IS NULL
UNION ALL SELECT row_id, module, period, 'article_null', article FROM clean_quotes WHERE article IS NULL
UNION ALL SELECT row_id, module, period, 'unit_spec_null', unit_spec FROM clean_quotes WHERE unit_spec IS NULL
UNION ALL SELECT row_id, module, period, 'period_null', CAST(period AS VARCHAR) FROM clean_quotes WHERE period IS NULL
UNION ALL SELECT row_id, module, period, 'price_null', CAST(price AS VARCHAR) FROM clean_quotes WHERE price IS NULL
UNION ALL SELECT row_id, module, period, 'price_not_positive', CAST(price AS VARCHAR) FROM clean_quotes WHERE price <= 0
