-- Per outlet: kept quotes, those without a previous published price, and flagged ones.
-- uses: outlier_review_codes, kept_quotes
SELECT r.module, r.period, r.muni_code, k.source, count(*) AS n_quotes,
       count(*) FILTER (WHERE r.review_code = 2) AS n_no_prev,
       count(*) FILTER (WHERE r.review_code IN (1, 3)) AS n_flagged,
       count(*) FILTER (WHERE r.review_code = 2) / count(*) AS gap_share
FROM outlier_review_codes r JOIN kept_quotes k USING (row_id)
GROUP BY r.module, r.period, r.muni_code, k.source
