-- uses: staging_after_lake
SELECT * EXCLUDE (raw_json) FROM staging_after_lake
