-- Journal headers as of 2024-04-01 00:00 UTC: latest version among rows dated after the epoch and at or before it.
SELECT journal_num, rec_id, company, journal_type, name, posted, posted_at, created_by, created_at, row_version,
       modified_at, landed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_id ORDER BY row_version DESC) AS rn
    FROM journal_headers
    WHERE modified_at > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND modified_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
) t
WHERE rn = 1
