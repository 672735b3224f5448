-- Our published cells pooled per market and product against the legacy published-cell export.
-- uses: cell_averages, normalised_rows
WITH ours AS (
    SELECT module, period, muni_code, product, sum(n_quotes) AS our_n,
           CAST(sum(price_sum) AS DOUBLE) / sum(n_quotes) AS our_mean
    FROM cell_averages WHERE published GROUP BY ALL
),
legacy AS (
    SELECT module, period, muni_code, product, n_quotes AS legacy_n, mean_price AS legacy_mean
    FROM (SELECT *, row_number() OVER (PARTITION BY module, period, muni_code, product
                                       ORDER BY mean_price ASC NULLS LAST, n_quotes) AS rn
          FROM normalised_rows WHERE side = 'legacy' AND sheet_norm = 'published cells')
    WHERE rn = 1
)
SELECT coalesce(o.module, l.module) AS module, coalesce(o.period, l.period) AS period,
       coalesce(o.muni_code, l.muni_code) AS muni_code, coalesce(o.product, l.product) AS product,
       o.our_n, l.legacy_n, o.our_mean, l.legacy_mean,
       CASE WHEN l.module IS NULL THEN 'only_ours' WHEN o.module IS NULL THEN 'only_legacy'
            WHEN o.our_n = l.legacy_n AND abs(l.legacy_mean - o.our_mean) <= 1e-5 + 1e-5 * abs(o.our_mean) THEN 'match'
            ELSE 'mismatch' END AS status
FROM ours o FULL JOIN legacy l
  ON o.module = l.module AND o.period = l.period AND o.muni_code = l.muni_code AND o.product = l.product
