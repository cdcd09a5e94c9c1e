-- Journal headers with the fixed batch time 2024-07-01 12:00 UTC as processing_time.
SELECT *, TIMESTAMPTZ '2024-07-01 12:00:00+00' AS processing_time FROM journal_headers
