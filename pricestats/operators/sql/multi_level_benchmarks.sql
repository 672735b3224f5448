-- Quote statistics at national, department and municipal level, by product and by article.
-- uses: enrich_quotes
WITH g AS (
    SELECT module, period, 'national' AS level, 'product' AS item_kind, NULL::VARCHAR AS area, product AS item, price FROM enrich_quotes
    UNION ALL SELECT module, period, 'national', 'article', NULL, article_key, price FROM enrich_quotes
    UNION ALL SELECT module, period, 'department', 'product', dept_code, product, price FROM enrich_quotes
    UNION ALL SELECT module, period, 'department', 'article', dept_code, article_key, price FROM enrich_quotes
    UNION ALL SELECT module, period, 'municipal', 'product', muni_code, product, price FROM enrich_quotes
    UNION ALL SELECT module, period, 'municipal', 'article', muni_code, article_key, price FROM enrich_quotes
)
SELECT module, period, level, item_kind, area, item, count(*) AS n_quotes,
       avg(CAST(price AS DOUBLE)) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM g GROUP BY ALL
