-- Mismatches per compared column of reports with equal row counts.
-- uses: value_diff
SELECT module, period, sheet_norm, column_name, count(*) AS n_rows, count(*) FILTER (WHERE differs) AS n_mismatch
FROM (
    SELECT module, period, sheet_norm, 'muni_code' AS column_name, d_muni_code AS differs FROM value_diff
    UNION ALL SELECT module, period, sheet_norm, 'product', d_product FROM value_diff
    UNION ALL SELECT module, period, sheet_norm, 'n_quotes', d_n_quotes FROM value_diff
    UNION ALL SELECT module, period, sheet_norm, 'mean_price', d_mean_price FROM value_diff
    UNION ALL SELECT module, period, sheet_norm, 'min_price', d_min_price FROM value_diff
    UNION ALL SELECT module, period, sheet_norm, 'max_price', d_max_price FROM value_diff
)
GROUP BY ALL
