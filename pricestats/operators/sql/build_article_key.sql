-- Lookup key of every raw quote by its module's key mode.
-- uses: raw_quote_fields
SELECT row_id, module, c_key AS article_key FROM raw_quote_fields
