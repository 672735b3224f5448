-- Dispersion rows with a coefficient of variation above 30.
-- uses: cell_dispersion_report
SELECT module, period, muni_code, product_group, product, cpc, n_quotes, mean_price, cv
FROM cell_dispersion_report WHERE cv > 30
