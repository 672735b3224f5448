-- Most frequent non-null CPC per product among kept quotes; ties to the smallest code.
-- uses: kept_quotes
SELECT module, period, product, cpc, n_quotes
FROM (
    SELECT module, period, product, cpc, count(*) AS n_quotes,
           row_number() OVER (PARTITION BY module, period, product ORDER BY count(*) DESC, cpc) AS rn
    FROM kept_quotes WHERE cpc IS NOT NULL
    GROUP BY module, period, product, cpc
)
WHERE rn = 1
