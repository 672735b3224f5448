-- Missing stages and balance of row counts in the latest stored run of each module and period.
WITH attempts AS (
    SELECT *, max(run_id) OVER (PARTITION BY module, period) AS last_run FROM run_stage_log
),
counts AS (
    SELECT module, period, stage, arg_max(struct_pack(n := n_rows), entry_id).n AS n
    FROM attempts WHERE run_id = last_run GROUP BY ALL
),
keys AS (
    SELECT module, period FROM run_stage_log
    UNION
    SELECT q.module, q.period FROM price_quotes q JOIN survey_modules m USING (module)
    WHERE list_contains(m.active_months, month(q.period))
),
stages AS (
    SELECT * FROM (VALUES (1, 'clean'), (2, 'unmatched'), (3, 'enriched'), (4, 'duplicates'), (5, 'checked'),
        (6, 'dispersion'), (7, 'outliers'), (8, 'published'), (9, 'suppressed'), (10, 'compared')) t(place, stage)
),
told AS (
    SELECT k.module, k.period,
        coalesce(list(s.stage ORDER BY s.place) FILTER (WHERE c.n IS NULL), []) AS missing,
        max(c.n) FILTER (WHERE s.stage = 'clean') AS clean, max(c.n) FILTER (WHERE s.stage = 'unmatched') AS unmatched,
        max(c.n) FILTER (WHERE s.stage = 'enriched') AS enriched, max(c.n) FILTER (WHERE s.stage = 'duplicates') AS duplicates,
        max(c.n) FILTER (WHERE s.stage = 'checked') AS checked, max(c.n) FILTER (WHERE s.stage = 'published') AS published,
        max(c.n) FILTER (WHERE s.stage = 'compared') AS compared
    FROM keys k CROSS JOIN stages s LEFT JOIN counts c ON c.module = k.module AND c.period = k.period AND c.stage = s.stage
    GROUP BY k.module, k.period
),
balances AS (
    SELECT module, period, missing,
        coalesce(clean = unmatched + enriched, true) AND coalesce(enriched = duplicates + checked, true)
        AND coalesce(compared = published, true) AS balanced
    FROM told
)
SELECT b.module, b.period, r.run_id, b.missing, b.balanced, len(b.missing) = 0 AND b.balanced AS complete
FROM balances b LEFT JOIN (SELECT module, period, max(run_id) AS run_id FROM run_stage_log GROUP BY ALL) r USING (module, period)
