-- Reported cells whose quotes come from fewer outlets than the module's minimum of quotes.
-- uses: reported_cells, kept_quotes
WITH o AS (
    SELECT module, period, muni_code, product_group, product, list(DISTINCT outlet) AS outlets
    FROM (SELECT *, coalesce(upper(regexp_replace(source, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS outlet FROM kept_quotes)
    GROUP BY ALL
)
SELECT module, period, muni_code, product_group, product, r.n_quotes, len(o.outlets) AS n_outlets, list_sort(o.outlets) AS outlets, r.mean_price
FROM reported_cells r
JOIN o USING (module, period, muni_code, product_group, product)
JOIN survey_modules m USING (module)
WHERE len(o.outlets) < m.min_n
