-- Raw quotes failing the status test, else the price test.
-- uses: raw_quote_fields
SELECT row_id, module, period,
       CASE WHEN NOT status_ok THEN 'status' ELSE 'price' END AS reason,
       status AS raw_status, price AS raw_price
FROM raw_quote_fields
WHERE NOT (status_ok AND price_ok)
