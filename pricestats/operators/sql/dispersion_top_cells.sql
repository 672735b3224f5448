-- The ten most dispersed cells per module and period.
-- uses: cell_dispersion_report
SELECT module, period, CAST(rank AS INTEGER) AS rank, muni_code, product_group, product, cpc, n_quotes, cv
FROM (SELECT *, row_number() OVER (PARTITION BY module, period ORDER BY cv DESC, muni_code NULLS LAST,
                                   product_group NULLS LAST, product NULLS LAST, cpc NULLS LAST) AS rank
      FROM cell_dispersion_report WHERE cv IS NOT NULL)
WHERE rank <= 10
