-- Series identifier of every history row and reviewed outlier.
WITH rows AS (
    SELECT 'price_history' AS source_table, line_no, muni_code, source, article, brand, registry, unit_spec
    FROM price_history
    UNION ALL
    SELECT 'reviewed_outliers', line_no, muni_code, source, article, brand, registry, unit_spec
    FROM reviewed_outliers
)
SELECT source_table, line_no,
       replace(
           coalesce(CASE WHEN TRY_CAST(trim(muni_code) AS DECIMAL(38, 10)) IS NOT NULL
                         THEN CAST(CAST(trunc(TRY_CAST(trim(muni_code) AS DECIMAL(38, 10))) AS BIGINT) AS VARCHAR) END,
                    muni_code, '.')
           || coalesce(source, '') || coalesce(article, '') || coalesce(brand, '')
           || coalesce(CASE WHEN TRY_CAST(trim(registry) AS DECIMAL(38, 10)) IS NOT NULL
                            THEN CAST(CAST(trunc(TRY_CAST(trim(registry) AS DECIMAL(38, 10))) AS BIGINT) AS VARCHAR) END,
                       registry, '.')
           || coalesce(unit_spec, ''),
           ' ', '') AS series_id
FROM rows
