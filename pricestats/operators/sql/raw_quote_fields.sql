-- Raw quotes with every field trimmed of Unicode white space, the registry
-- cleaned, the price read as a decimal and the module settings attached.
WITH t AS (
    SELECT
        q.*, m.layout, m.key_mode,
        regexp_replace(q.muni_code, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_muni,
        split_part(regexp_replace(q.cpc, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.', 1) AS t_cpc,
        split_part(regexp_replace(q.registry, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.', 1) AS t_reg,
        TRY_CAST(regexp_replace(q.price, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(18, 4)) AS t_price,
        upper(regexp_replace(q.status, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS t_status,
        upper(regexp_replace(q.article, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS u_article,
        upper(regexp_replace(q.brand, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS u_brand,
        upper(regexp_replace(q.unit_spec, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS u_unit_spec,
        regexp_replace(q.characteristic, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_characteristic
    FROM price_quotes q
    LEFT JOIN survey_modules m USING (module)
),
r AS (
    SELECT
        *,
        CASE
            WHEN regexp_matches(t_reg, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(substr(t_reg, 1, 10), '%Y-%m-%d') IS NOT NULL
            THEN CAST(date_diff('day', DATE '1899-12-30', CAST(try_strptime(substr(t_reg, 1, 10), '%Y-%m-%d') AS DATE)) AS VARCHAR)
            ELSE t_reg
        END AS c_reg
    FROM t
)
SELECT
    *,
    CASE WHEN length(t_muni) < 5 THEN lpad(t_muni, 5, '0') ELSE t_muni END AS c_muni,
    coalesce(t_status IN ('APROBADO', 'ANALIZADO CENTRAL'), false) AS status_ok,
    coalesce(t_price > 0, false) AS price_ok,
    CASE key_mode
        WHEN 'unit' THEN coalesce(u_article, '') || '_' || coalesce(u_unit_spec, '')
        WHEN 'brand_registry_unit' THEN concat_ws('_',
            CASE WHEN u_article IS NULL OR u_article IN ('', 'NAN', 'NONE') THEN 'NA' ELSE u_article END,
            CASE WHEN u_brand IS NULL OR u_brand IN ('', 'NAN', 'NONE') THEN 'NA' ELSE u_brand END,
            CASE WHEN upper(c_reg) IS NULL OR upper(c_reg) IN ('', 'NAN', 'NONE') THEN 'NA' ELSE upper(c_reg) END,
            CASE WHEN u_unit_spec IS NULL OR u_unit_spec IN ('', 'NAN', 'NONE') THEN 'NA' ELSE u_unit_spec END)
        WHEN 'characteristic' THEN CASE WHEN article IS NULL THEN NULL
            ELSE u_article || '_' || coalesce(upper(t_characteristic), 'NAN') END
    END AS c_key
FROM r
