-- Clean quotes and distinct keys each catalog misses, per module and period.
-- uses: clean_quotes
WITH f AS (
    SELECT c.module, c.period, c.article_key,
           g.article_key IS NULL AS no_group, p.article_key IS NULL AS no_product
    FROM clean_quotes c
    LEFT JOIN group_catalog g ON g.article_key = c.article_key
    LEFT JOIN product_catalog p ON p.article_key = c.article_key
)
SELECT module, period, count(*) AS n_quotes,
       count(*) FILTER (WHERE no_group) AS no_group,
       count(*) FILTER (WHERE no_product) AS no_product,
       count(DISTINCT coalesce(article_key, chr(0) || 'null')) AS keys,
       count(DISTINCT CASE WHEN no_group THEN coalesce(article_key, chr(0) || 'null') END) AS keys_no_group,
       count(DISTINCT CASE WHEN no_product THEN coalesce(article_key, chr(0) || 'null') END) AS keys_no_product
FROM f
GROUP BY module, period
