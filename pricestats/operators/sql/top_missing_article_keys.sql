-- The 20 keys per module with most quotes missing a catalog.
-- uses: clean_quotes
WITH m AS (
    SELECT c.module, c.article_key, count(*) AS n_quotes, count(DISTINCT c.period) AS n_periods
    FROM clean_quotes c
    LEFT JOIN group_catalog g ON g.article_key = c.article_key
    LEFT JOIN product_catalog p ON p.article_key = c.article_key
    WHERE c.article_key IS NOT NULL AND (g.article_key IS NULL OR p.article_key IS NULL)
    GROUP BY c.module, c.article_key
)
SELECT module, CAST(rank AS INTEGER) AS rank, article_key, n_quotes, n_periods
FROM (SELECT *, row_number() OVER (PARTITION BY module ORDER BY n_quotes DESC, article_key) AS rank FROM m)
WHERE rank <= 20
