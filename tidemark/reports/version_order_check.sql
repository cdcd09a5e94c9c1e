-- Distinct versions per record in version order; flag a change time earlier than the previous version's.
WITH v AS (
    SELECT DISTINCT 'ledger_entries' AS entity, rec_id, row_version, modified_at FROM ledger_entries
    UNION ALL SELECT DISTINCT 'journal_lines', rec_id, row_version, modified_at FROM journal_lines
    UNION ALL SELECT DISTINCT 'journal_headers', rec_id, row_version, modified_at FROM journal_headers
), w AS (
    SELECT *, lag(row_version) OVER (PARTITION BY entity, rec_id ORDER BY row_version) AS prev_row_version,
              lag(modified_at) OVER (PARTITION BY entity, rec_id ORDER BY row_version) AS prev_modified_at
    FROM v
)
SELECT entity, rec_id, row_version, modified_at, prev_row_version, prev_modified_at
FROM w
WHERE modified_at < prev_modified_at
