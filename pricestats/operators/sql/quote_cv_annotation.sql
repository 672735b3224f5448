-- Kept quotes with their cell's quote count and coefficient of variation.
-- uses: kept_quotes
SELECT row_id, module, period, muni_code, product,
       count(*) OVER w AS n_cell,
       CASE WHEN count(*) OVER w >= 2
            THEN stddev_samp(CAST(price AS DOUBLE)) OVER w / avg(CAST(price AS DOUBLE)) OVER w * 100 END AS cv
FROM kept_quotes
WINDOW w AS (PARTITION BY module, period, muni_code, product)
