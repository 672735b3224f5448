-- Clean quotes matched at geography, group and product lookups.
-- uses: clean_quotes, geography
SELECT c.row_id, c.module, c.period, c.muni_code, g.dept_code, g.dept_name, g.muni_name,
       c.source, c.informant, c.cpc, c.article, c.brand, c.registry, c.unit_spec, c.characteristic,
       c.pack, c.unit, c.qty, c.article_key, gc.product_group, pc.product, c.price
FROM clean_quotes c
JOIN geography g ON g.code = c.muni_code
JOIN group_catalog gc ON gc.article_key = c.article_key
JOIN product_catalog pc ON pc.article_key = c.article_key
