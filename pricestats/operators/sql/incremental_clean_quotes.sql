-- The clean table after incremental loading equals cleaning the whole table.
-- uses: clean_quotes
SELECT row_id, module, period, muni_code, article_key, price FROM clean_quotes
