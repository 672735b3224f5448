-- Cell averages once every quote has arrived.
-- uses: cell_averages
SELECT module, period, muni_code, product_group, product, n_quotes, mean_price, published FROM cell_averages
