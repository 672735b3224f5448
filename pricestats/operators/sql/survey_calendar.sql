-- Modules due in each month from the earliest to the latest quote period.
WITH months AS (
    SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
    FROM price_quotes
)
SELECT mo.period, m.module,
       ['ENE', 'FEB', 'MAR', 'ABR', 'MAY', 'JUN', 'JUL', 'AGO', 'SEP', 'OCT', 'NOV', 'DIC'][month(mo.period)]
           || lpad(CAST(year(mo.period) AS VARCHAR), 4, '0') AS label,
       CAST(mo.period - to_months(coalesce(m.step_months, 1)) AS DATE) AS prev_period,
       m.gap_review, m.thematic_review
FROM months mo
JOIN survey_modules m ON list_contains(m.active_months, month(mo.period))
