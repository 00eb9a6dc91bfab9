-- uses: tagged_calls
SELECT * FROM tagged_calls WHERE source IS NOT NULL
