-- Reviewed outliers with code 2, a current price and an incident other than exactly IA or IN.
SELECT o.line_no, o.module, o.period, o.muni_code, o.source, o.article, o.brand, o.registry,
       o.unit_spec, o.incident, o.current_price
FROM reviewed_outliers o
JOIN survey_modules m ON m.module = o.module AND m.gap_review
WHERE o.review_code = 2 AND o.current_price IS NOT NULL
  AND (o.incident IS NULL OR o.incident NOT IN ('IA', 'IN'))
