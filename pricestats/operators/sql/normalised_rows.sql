-- Report rows with text trimmed and blanked, doubles rounded half-even to six places.
SELECT side,
       regexp_replace(lower(regexp_replace(sheet, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS sheet_norm,
       module, period,
       coalesce(regexp_replace(muni_code, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS muni_code,
       coalesce(regexp_replace(product, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS product,
       n_quotes,
       round_even(mean_price, 6) AS mean_price, round_even(min_price, 6) AS min_price,
       round_even(max_price, 6) AS max_price
FROM parity_cells
WHERE NOT (muni_code IS NULL AND product IS NULL AND n_quotes IS NULL AND mean_price IS NULL
           AND min_price IS NULL AND max_price IS NULL)
