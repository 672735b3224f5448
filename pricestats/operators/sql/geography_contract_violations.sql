-- Broken rules of the municipality table.
WITH g AS (
    SELECT muni_code AS raw_code,
           CASE WHEN length(t) < 5 THEN lpad(t, 5, '0') ELSE t END AS code, dept_code, dept_name
    FROM (SELECT *, regexp_replace(muni_code, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM municipalities)
),
n AS (SELECT *, count(*) OVER (PARTITION BY code) AS held FROM g)
SELECT raw_code, code, 'code_length' AS rule FROM n WHERE code IS NULL OR length(code) <> 5
UNION ALL SELECT raw_code, code, 'dept_code_null' FROM n WHERE dept_code IS NULL
UNION ALL SELECT raw_code, code, 'dept_name_null' FROM n WHERE dept_name IS NULL
UNION ALL SELECT raw_code, code, 'duplicate_code' FROM n WHERE held > 1
