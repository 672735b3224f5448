-- Both catalogs with the last update of each key overriding existing entries.
WITH u AS (
    SELECT line_no, module,
           upper(regexp_replace(article_key, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k,
           regexp_replace(published_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name
    FROM catalog_updates
),
last AS (
    SELECT k, module, name
    FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY line_no DESC) AS rn
          FROM u WHERE k IS NOT NULL AND k <> '')
    WHERE rn = 1
),
upd AS (
    SELECT l.k AS article_key, m.report_groups[1] AS product_group, l.name AS product
    FROM last l LEFT JOIN survey_modules m USING (module)
),
keys AS (
    SELECT article_key FROM group_catalog UNION SELECT article_key FROM product_catalog
    UNION SELECT article_key FROM upd
)
SELECT k.article_key,
       CASE WHEN u.article_key IS NOT NULL THEN u.product_group ELSE g.product_group END AS product_group,
       CASE WHEN u.article_key IS NOT NULL THEN u.product ELSE p.product END AS product,
       CASE WHEN u.article_key IS NOT NULL THEN 'update' ELSE 'existing' END AS origin
FROM keys k
LEFT JOIN upd u USING (article_key)
LEFT JOIN group_catalog g USING (article_key)
LEFT JOIN product_catalog p USING (article_key)
