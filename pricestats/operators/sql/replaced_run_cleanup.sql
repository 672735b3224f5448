-- Logged runs, whether they are complete, and whether a later complete run has replaced them.
WITH stages AS (
    SELECT module, period, run_id, stage, arg_max(struct_pack(n := n_rows), entry_id).n AS n FROM run_stage_log GROUP BY ALL
),
runs AS (
    SELECT module, period, run_id,
           count(n) FILTER (WHERE stage IN ('clean', 'unmatched', 'enriched', 'duplicates', 'checked', 'dispersion', 'outliers',
                                            'published', 'suppressed', 'compared')) = 10
           AND coalesce(max(n) FILTER (WHERE stage = 'clean') = max(n) FILTER (WHERE stage = 'unmatched') + max(n) FILTER (WHERE stage = 'enriched'), true)
           AND coalesce(max(n) FILTER (WHERE stage = 'enriched') = max(n) FILTER (WHERE stage = 'duplicates') + max(n) FILTER (WHERE stage = 'checked'), true)
           AND coalesce(max(n) FILTER (WHERE stage = 'compared') = max(n) FILTER (WHERE stage = 'published'), true) AS complete
    FROM stages GROUP BY ALL
)
SELECT module, period, run_id, complete,
       coalesce(run_id < max(run_id) FILTER (WHERE complete) OVER (PARTITION BY module, period), false) AS replaced, l.n_rows
FROM runs JOIN (SELECT module, period, run_id, CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS n_rows FROM run_stage_log GROUP BY ALL) l
    USING (module, period, run_id)
