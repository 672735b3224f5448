-- Parity results per module.
-- uses: report_shape_diff, report_value_diff
WITH f AS (SELECT module, period, sheet_norm, sum(n_mismatch) AS mism FROM report_value_diff GROUP BY ALL),
s AS (
    SELECT s.module, count(*) AS n_reports,
           count(*) FILTER (WHERE presence <> 'both') AS n_missing,
           count(*) FILTER (WHERE presence = 'both' AND row_diff = 0 AND coalesce(f.mism, 0) = 0) AS n_pass
    FROM report_shape_diff s LEFT JOIN f USING (module, period, sheet_norm)
    GROUP BY s.module
)
SELECT module, n_reports, n_missing, n_pass, n_reports - n_missing - n_pass AS n_fail,
       CASE WHEN n_reports - n_missing > 0 THEN n_pass / (n_reports - n_missing) END AS pass_rate
FROM s
