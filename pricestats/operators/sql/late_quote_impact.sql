-- Cells whose count, sum or published flag changes when quotes loaded 45 days or more after the period count.
-- uses: cell_averages, enrich_quotes
WITH late AS (
    SELECT row_id FROM price_quotes WHERE loaded_at >= CAST(period + INTERVAL 45 DAY AS TIMESTAMP)
),
-- On-time cells: the flow over on-time quotes only.  Duplicate copies share cell and price, so
-- dropping late rows before or after removing duplicates leaves the same cells.
on_time_kept AS (
    SELECT * FROM (
        SELECT e.*, min(e.row_id) OVER (PARTITION BY e.module, e.period, e.muni_code, e.source, e.informant, e.cpc,
            e.article, e.brand, e.registry, e.unit_spec, e.characteristic, e.price) AS first_id
        FROM enrich_quotes e WHERE e.row_id NOT IN (SELECT row_id FROM late))
    WHERE row_id = first_id
),
a AS (
    SELECT k.module, k.period, k.muni_code, k.product_group, k.product, count(*) AS n, sum(k.price) AS s,
           coalesce(count(*) >= any_value(m.min_n), false) AS pub
    FROM on_time_kept k LEFT JOIN survey_modules m USING (module) GROUP BY k.module, k.period, k.muni_code, k.product_group, k.product
)
SELECT coalesce(a.module, b.module) AS module, coalesce(a.period, b.period) AS period,
       coalesce(a.muni_code, b.muni_code) AS muni_code, coalesce(a.product_group, b.product_group) AS product_group,
       coalesce(a.product, b.product) AS product,
       a.n AS n_on_time, b.n_quotes AS n_all, CAST(a.s AS DOUBLE) / a.n AS mean_on_time, b.mean_price AS mean_all,
       coalesce(a.pub, false) AS published_on_time, coalesce(b.published, false) AS published_all
FROM a FULL JOIN cell_averages b
  ON a.module = b.module AND a.period = b.period AND a.muni_code = b.muni_code
 AND a.product_group = b.product_group AND a.product = b.product
WHERE a.n IS DISTINCT FROM b.n_quotes OR a.s IS DISTINCT FROM b.price_sum
   OR coalesce(a.pub, false) <> coalesce(b.published, false)
