-- Group and product per short key from its first master row, and the master rows per key.
-- uses: short_key
WITH r AS (
    SELECT s.short_key, m.line_no,
           regexp_replace(m.product_group, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS product_group,
           regexp_replace(m.product, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS product,
           row_number() OVER (PARTITION BY s.short_key ORDER BY m.line_no) AS rn,
           count(*) OVER (PARTITION BY s.short_key) AS n_rows
    FROM short_key s JOIN catalog_master m USING (line_no)
)
SELECT short_key, product_group, product, n_rows FROM r WHERE rn = 1
