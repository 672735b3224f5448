-- One municipality row per padded code; the smaller raw code wins a clash.
WITH p AS (
    SELECT muni_code AS raw_code,
           CASE WHEN length(t) < 5 THEN lpad(t, 5, '0') ELSE t END AS code,
           dept_code, dept_name, muni_name
    FROM (SELECT *, regexp_replace(muni_code, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM municipalities)
)
SELECT code, dept_code, dept_name, muni_name
FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY raw_code) AS rn FROM p WHERE code IS NOT NULL)
WHERE rn = 1
