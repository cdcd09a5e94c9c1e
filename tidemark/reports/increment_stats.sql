-- Rows past each feed's stored mark (epoch when missing or NULL) and their largest change time.
WITH feeds AS (
    SELECT 'ledger_entries' AS entity, modified_at FROM ledger_entries
    UNION ALL SELECT 'journal_lines', modified_at FROM journal_lines
    UNION ALL SELECT 'journal_headers', modified_at FROM journal_headers
), marks AS (
    SELECT e.entity, coalesce(c.last_watermark, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS mark
    FROM (VALUES ('ledger_entries'), ('journal_lines'), ('journal_headers')) e(entity)
    LEFT JOIN control_state c ON c.entity = e.entity
)
SELECT m.entity, count(f.modified_at) AS rows, max(f.modified_at) AS new_watermark, count(f.modified_at) > 0 AS has_new_rows
FROM marks m LEFT JOIN feeds f ON f.entity = m.entity AND f.modified_at > m.mark
GROUP BY m.entity
