-- Lookup key cut from every catalog-master key.
WITH k AS (
    SELECT line_no,
           upper(regexp_replace(long_key, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k
    FROM catalog_master WHERE long_key IS NOT NULL
)
SELECT line_no,
       CASE WHEN NOT contains(k, '|') THEN k
            ELSE array_to_string(
                string_split(k, '_')[1:list_position(list_transform(string_split(k, '_'), lambda p: contains(p, '|')), true)],
                '_')
       END AS short_key
FROM k
