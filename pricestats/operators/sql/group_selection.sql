-- Compared cells per module, period and group, with whether the group is reported.
-- uses: compare_cells
SELECT c.module, c.period, c.product_group,
       coalesce(list_contains(m.report_groups, c.product_group), false) AS reported, count(*) AS n_cells
FROM compare_cells c LEFT JOIN survey_modules m USING (module)
GROUP BY c.module, c.period, c.product_group, m.report_groups
