-- Latest change and landing per feed; whole hours from the latest change to 2024-10-01 00:00 UTC.
SELECT entity, max(modified_at) AS latest_change, max(landed_at) AS latest_landing,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-10-01 00:00:00+00') - epoch_us(max(modified_at))) / 3600000000.0) AS BIGINT)
           AS change_age_hours
FROM (
    SELECT 'ledger_entries' AS entity, modified_at, landed_at FROM ledger_entries
    UNION ALL SELECT 'journal_lines', modified_at, landed_at FROM journal_lines
    UNION ALL SELECT 'journal_headers', modified_at, landed_at FROM journal_headers
) t
GROUP BY entity
