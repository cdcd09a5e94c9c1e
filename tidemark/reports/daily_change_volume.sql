-- Dated changes per change feed and UTC day of change, with deletes.
SELECT entity, CAST(timezone('UTC', modified_at) AS DATE) AS change_date, count(*) AS rows,
       count(*) FILTER (WHERE is_deleted) AS deletes
FROM (
    SELECT 'ledger_entries' AS entity, modified_at, is_deleted FROM ledger_entries
    UNION ALL SELECT 'journal_lines', modified_at, is_deleted FROM journal_lines
    UNION ALL SELECT 'journal_headers', modified_at, false FROM journal_headers
) t
WHERE modified_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
GROUP BY 1, 2
