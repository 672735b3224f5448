-- Quotes without a previous published price, with the last earlier price of their series.
-- uses: clean_quotes, outlier_review_codes, last_price_per_month
WITH q AS (
    SELECT row_id, module, period, price,
           replace(
               coalesce(CASE WHEN TRY_CAST(trim(muni_code) AS DECIMAL(38, 10)) IS NOT NULL
                             THEN CAST(CAST(trunc(TRY_CAST(trim(muni_code) AS DECIMAL(38, 10))) AS BIGINT) AS VARCHAR) END, muni_code, '.')
               || coalesce(source, '') || coalesce(article, '') || coalesce(brand, '')
               || coalesce(CASE WHEN TRY_CAST(trim(registry) AS DECIMAL(38, 10)) IS NOT NULL
                                THEN CAST(CAST(trunc(TRY_CAST(trim(registry) AS DECIMAL(38, 10))) AS BIGINT) AS VARCHAR) END, registry, '.')
               || coalesce(unit_spec, ''), ' ', '') AS series_id
    FROM clean_quotes
),
known AS (
    SELECT module, series_id, period AS ref_month, CAST(price AS DOUBLE) AS ref_price, 'quotes' AS ref_source, row_id AS place FROM q
    UNION ALL
    SELECT module, series_id, price_month, CAST(price AS DOUBLE), 'history', -1 FROM last_price_per_month
),
wanted AS (
    SELECT q.* FROM q JOIN outlier_review_codes c USING (row_id) JOIN survey_modules m ON m.module = q.module
    WHERE c.review_code = 2 AND m.gap_review
),
ranked AS (
    SELECT w.row_id, w.module, w.period, w.series_id, w.price, k.ref_month, k.ref_price, k.ref_source,
           row_number() OVER (PARTITION BY w.row_id ORDER BY k.ref_month DESC NULLS LAST, k.ref_source = 'quotes' DESC, k.place DESC) AS n
    FROM wanted w LEFT JOIN known k ON k.module = w.module AND k.series_id = w.series_id AND k.ref_month < w.period
)
SELECT row_id, module, period, series_id, price, ref_month, ref_price, ref_source,
       CASE WHEN ref_price <> 0 THEN (CAST(price AS DOUBLE) / ref_price - 1) * 100 END AS change_pct
FROM ranked WHERE n = 1
