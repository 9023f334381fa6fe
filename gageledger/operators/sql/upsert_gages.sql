SELECT * FROM gages ANTI JOIN upserted_gages USING (id)
UNION ALL
SELECT * FROM upserted_gages
