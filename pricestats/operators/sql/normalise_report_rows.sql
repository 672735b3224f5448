-- Exported report rows of both sides, normalised for comparison.
-- uses: normalised_rows
SELECT * FROM normalised_rows
