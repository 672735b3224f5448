-- Rows per report and side, the row difference and where the report is present.
-- uses: normalised_rows
SELECT module, period, sheet_norm,
       count(*) FILTER (WHERE side = 'legacy') AS n_legacy,
       count(*) FILTER (WHERE side = 'current') AS n_current,
       count(*) FILTER (WHERE side = 'current') - count(*) FILTER (WHERE side = 'legacy') AS row_diff,
       CASE WHEN count(*) FILTER (WHERE side = 'legacy') > 0 AND count(*) FILTER (WHERE side = 'current') > 0 THEN 'both'
            WHEN count(*) FILTER (WHERE side = 'legacy') > 0 THEN 'legacy_only' ELSE 'current_only' END AS presence
FROM normalised_rows
GROUP BY module, period, sheet_norm
