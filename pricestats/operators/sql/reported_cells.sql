-- Compared cells of groups the module reports, with market label and coverage.
-- uses: compare_cells, cell_averages
SELECT x.*, count(*) OVER (PARTITION BY x.module, x.period, x.product_group, x.product) AS coverage
FROM (
    SELECT cc.*, coalesce(ca.dept_code, substr(cc.muni_code, 1, 2)) AS dept_code, ca.dept_name, ca.muni_name,
           ca.muni_name || ' (' || ca.dept_name || ')' AS market
    FROM compare_cells cc
    JOIN cell_averages ca USING (module, period, muni_code, product_group, product)
    WHERE EXISTS (SELECT 1 FROM survey_modules m
                  WHERE m.module = cc.module AND list_contains(m.report_groups, cc.product_group))
) x
