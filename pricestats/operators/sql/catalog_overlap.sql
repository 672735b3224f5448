-- Distinct cleaned update keys per module and those already in the product catalog.
WITH k AS (
    SELECT DISTINCT module,
           upper(regexp_replace(article_key, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k
    FROM catalog_updates
)
SELECT module, count(*) AS n_keys,
       count(*) FILTER (WHERE k IN (SELECT article_key FROM product_catalog)) AS n_overlap
FROM k WHERE k IS NOT NULL AND k <> ''
GROUP BY module
