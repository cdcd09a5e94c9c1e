-- Rows occurring more than once per change feed, identified by (rec_id, row_version).
SELECT entity, rec_id, row_version, count(*) AS copies
FROM (
    SELECT 'ledger_entries' AS entity, rec_id, row_version FROM ledger_entries
    UNION ALL SELECT 'journal_lines', rec_id, row_version FROM journal_lines
    UNION ALL SELECT 'journal_headers', rec_id, row_version FROM journal_headers
) t
GROUP BY entity, rec_id, row_version
HAVING count(*) > 1
