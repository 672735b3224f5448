-- Accepted quotes with a usable price, codes and pack fields cleaned.
-- uses: raw_quote_fields
SELECT
    row_id, module, period, c_muni AS muni_code, source, informant, t_cpc AS cpc, article, brand,
    c_reg AS registry, unit_spec, characteristic,
    CASE WHEN layout = 'characteristic' THEN t_characteristic
         ELSE coalesce(regexp_replace(split_part(unit_spec, '|', 1), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') END AS pack,
    CASE WHEN layout = 'characteristic' THEN ''
         ELSE coalesce(regexp_replace(split_part(unit_spec, '|', 2), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') END AS unit,
    CASE WHEN layout = 'characteristic' THEN ''
         ELSE coalesce(regexp_replace(split_part(unit_spec, '|', 3), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') END AS qty,
    c_key AS article_key,
    t_price AS price
FROM raw_quote_fields
WHERE status_ok AND price_ok
