-- Clean quotes leaving the flow, with the first lookup that failed.
-- uses: clean_quotes, geography
SELECT c.row_id, c.module, c.period,
       CASE WHEN g.code IS NULL THEN 'geography'
            WHEN gc.article_key IS NULL THEN 'group'
            ELSE 'product' END AS reason,
       c.muni_code, c.article_key
FROM clean_quotes c
LEFT JOIN geography g ON g.code = c.muni_code
LEFT JOIN group_catalog gc ON gc.article_key = c.article_key
LEFT JOIN product_catalog pc ON pc.article_key = c.article_key
WHERE g.code IS NULL OR gc.article_key IS NULL OR pc.article_key IS NULL
