-- uses: ingest_requests
SELECT * FROM ingest_requests
