-- Count, mean and CV per outlet and product in each retained period, for every report period.
-- uses: enrich_quotes, latest_four_periods
WITH r AS (
    SELECT s.report_period, s.slot, e.*
    FROM enrich_quotes e JOIN latest_four_periods s ON s.module = e.module AND s.period = e.period
),
cpc AS (
    SELECT module, report_period, product, cpc
    FROM (SELECT module, report_period, product, cpc,
                 row_number() OVER (PARTITION BY module, report_period, product ORDER BY count(*) DESC, cpc) AS rn
          FROM r WHERE cpc IS NOT NULL AND product IS NOT NULL
          GROUP BY module, report_period, product, cpc)
    WHERE rn = 1
),
w AS (
    SELECT module, report_period, source, product,
           count(*) FILTER (WHERE slot = 2) AS n_2, count(*) FILTER (WHERE slot = 3) AS n_3,
           count(*) FILTER (WHERE slot = 4) AS n_4, count(*) FILTER (WHERE slot = 5) AS n_5,
           avg(CAST(price AS DOUBLE)) FILTER (WHERE slot = 2) AS mean_2,
           avg(CAST(price AS DOUBLE)) FILTER (WHERE slot = 3) AS mean_3,
           avg(CAST(price AS DOUBLE)) FILTER (WHERE slot = 4) AS mean_4,
           avg(CAST(price AS DOUBLE)) FILTER (WHERE slot = 5) AS mean_5,
           CASE WHEN count(*) FILTER (WHERE slot = 2) >= 2 THEN stddev_samp(CAST(price AS DOUBLE)) FILTER (WHERE slot = 2) / avg(CAST(price AS DOUBLE)) FILTER (WHERE slot = 2) * 100 END AS cv_2,
           CASE WHEN count(*) FILTER (WHERE slot = 3) >= 2 THEN stddev_samp(CAST(price AS DOUBLE)) FILTER (WHERE slot = 3) / avg(CAST(price AS DOUBLE)) FILTER (WHERE slot = 3) * 100 END AS cv_3,
           CASE WHEN count(*) FILTER (WHERE slot = 4) >= 2 THEN stddev_samp(CAST(price AS DOUBLE)) FILTER (WHERE slot = 4) / avg(CAST(price AS DOUBLE)) FILTER (WHERE slot = 4) * 100 END AS cv_4,
           CASE WHEN count(*) FILTER (WHERE slot = 5) >= 2 THEN stddev_samp(CAST(price AS DOUBLE)) FILTER (WHERE slot = 5) / avg(CAST(price AS DOUBLE)) FILTER (WHERE slot = 5) * 100 END AS cv_5
    FROM r WHERE source IS NOT NULL AND product IS NOT NULL
    GROUP BY module, report_period, source, product
)
SELECT w.module, w.report_period, c.cpc, w.source, w.product, n_2, n_3, n_4, n_5,
       mean_2, mean_3, mean_4, mean_5, cv_2, cv_3, cv_4, cv_5,
       (mean_3 / mean_2 - 1) * 100 AS var_3_2, (mean_4 / mean_3 - 1) * 100 AS var_4_3,
       (mean_5 / mean_4 - 1) * 100 AS var_5_4
FROM w LEFT JOIN cpc c USING (module, report_period, product)
