-- Rows whose change time is NULL or at or before the epoch, per change feed.
SELECT entity, rec_id, row_version, modified_at, landed_at,
       CASE WHEN modified_at IS NULL THEN 'null' ELSE 'pre_epoch' END AS reason
FROM (
    SELECT 'ledger_entries' AS entity, rec_id, row_version, modified_at, landed_at FROM ledger_entries
    UNION ALL SELECT 'journal_lines', rec_id, row_version, modified_at, landed_at FROM journal_lines
    UNION ALL SELECT 'journal_headers', rec_id, row_version, modified_at, landed_at FROM journal_headers
) t
WHERE modified_at IS NULL OR modified_at <= TIMESTAMPTZ '1970-01-01 00:00:00+00'
