-- Compared cells per module, period and band of change, decided exactly.
-- uses: cell_averages, previous_published
WITH c AS (
    SELECT c.module, c.period, p.prev_sum,
           CAST(c.price_sum * 10000 AS HUGEINT) * p.prev_n - CAST(p.prev_sum * 10000 AS HUGEINT) * c.n_quotes AS num,
           CAST(p.prev_sum * 10000 AS HUGEINT) * c.n_quotes AS den
    FROM cell_averages c LEFT JOIN previous_published p USING (module, period, muni_code, product)
    WHERE c.published
)
SELECT module, period,
       CASE WHEN prev_sum IS NULL THEN 'no_previous' WHEN num >= den THEN 'extreme'
            WHEN num * 100 >= den * 25 THEN 'high' WHEN num * 100 <= den * -25 THEN 'low'
            ELSE 'normal' END AS band,
       count(*) AS n_cells
FROM c GROUP BY ALL
