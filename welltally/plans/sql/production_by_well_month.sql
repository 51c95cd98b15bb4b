-- uses: monthly_oil
SELECT * FROM monthly_oil ORDER BY pozo_id, mes NULLS FIRST
