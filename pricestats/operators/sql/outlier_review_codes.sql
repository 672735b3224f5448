-- Kept quotes with their cell mean, the previous published mean and the review code.
-- uses: kept_quotes, previous_published
WITH cell AS (
    SELECT module, period, muni_code, product, sum(price) AS s, count(*) AS n
    FROM kept_quotes GROUP BY ALL
),
coded AS (
    SELECT c.*, p.prev_sum, p.prev_n,
           CAST(c.s * 10000 AS HUGEINT) * p.prev_n - CAST(p.prev_sum * 10000 AS HUGEINT) * c.n AS num,
           CAST(p.prev_sum * 10000 AS HUGEINT) * c.n AS den
    FROM cell c LEFT JOIN previous_published p USING (module, period, muni_code, product)
)
SELECT k.row_id, k.module, k.period, k.muni_code, k.product,
       CAST(c.s AS DOUBLE) / c.n AS cell_mean, CAST(c.prev_sum AS DOUBLE) / c.prev_n AS prev_mean,
       ((CAST(c.s AS DOUBLE) / c.n) / (CAST(c.prev_sum AS DOUBLE) / c.prev_n) - 1) * 100 AS change_pct,
       CAST(CASE WHEN c.prev_sum IS NULL THEN 2
                 WHEN c.num * 100 >= c.den * 100 THEN 3
                 WHEN c.num * 100 >= c.den * 25 OR c.num * 100 <= c.den * -25 THEN 1
                 ELSE 0 END AS INTEGER) AS review_code
FROM kept_quotes k JOIN coded c USING (module, period, muni_code, product)
