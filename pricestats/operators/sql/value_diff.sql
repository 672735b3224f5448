-- Sorted-position pairing of both sides of reports with equal row counts.
-- uses: normalised_rows, report_shape_diff
WITH r AS (
    SELECT n.*, row_number() OVER (PARTITION BY n.side, n.module, n.period, n.sheet_norm
        ORDER BY n.muni_code NULLS FIRST, n.product NULLS FIRST, n.n_quotes NULLS FIRST,
                 n.mean_price NULLS FIRST, n.min_price NULLS FIRST, n.max_price NULLS FIRST) AS pos
    FROM normalised_rows n
    JOIN report_shape_diff s USING (module, period, sheet_norm)
    WHERE s.presence = 'both' AND s.row_diff = 0
)
SELECT l.module, l.period, l.sheet_norm, l.pos,
       l.muni_code IS DISTINCT FROM c.muni_code AS d_muni_code,
       l.product IS DISTINCT FROM c.product AS d_product,
       l.n_quotes IS DISTINCT FROM c.n_quotes AS d_n_quotes,
       NOT ((l.mean_price IS NULL AND c.mean_price IS NULL) OR coalesce(abs(l.mean_price - c.mean_price) <= 1e-5 + 1e-5 * abs(c.mean_price), false)) AS d_mean_price,
       NOT ((l.min_price IS NULL AND c.min_price IS NULL) OR coalesce(abs(l.min_price - c.min_price) <= 1e-5 + 1e-5 * abs(c.min_price), false)) AS d_min_price,
       NOT ((l.max_price IS NULL AND c.max_price IS NULL) OR coalesce(abs(l.max_price - c.max_price) <= 1e-5 + 1e-5 * abs(c.max_price), false)) AS d_max_price
FROM r l JOIN r c ON l.side = 'legacy' AND c.side = 'current' AND l.module = c.module
    AND l.period = c.period AND l.sheet_norm = c.sheet_norm AND l.pos = c.pos
