-- The five columns with most mismatches per module.
-- uses: report_value_diff
SELECT module, CAST(rank AS INTEGER) AS rank, column_name, n_mismatch
FROM (
    SELECT module, column_name, sum(n_mismatch) AS n_mismatch,
           row_number() OVER (PARTITION BY module ORDER BY sum(n_mismatch) DESC, column_name) AS rank
    FROM report_value_diff GROUP BY module, column_name HAVING sum(n_mismatch) > 0
)
WHERE rank <= 5
