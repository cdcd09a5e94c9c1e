-- Stored marks against the listed raw zone and the newest dated change of each change feed.
WITH present AS (
    SELECT DISTINCT regexp_extract(path, '^([^/]+)/.', 1) AS entity FROM landing_files
), latest AS (
    SELECT 'ledger_entries' AS entity, max(modified_at) AS latest_change FROM ledger_entries
        WHERE modified_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
    UNION ALL SELECT 'journal_lines', max(modified_at) FROM journal_lines
        WHERE modified_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
    UNION ALL SELECT 'journal_headers', max(modified_at) FROM journal_headers
        WHERE modified_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
)
SELECT c.entity, c.last_watermark AS stored_mark, l.latest_change,
       CASE WHEN c.last_watermark IS NULL THEN 'never_loaded'
            WHEN c.entity NOT IN (SELECT entity FROM present WHERE entity <> '' AND entity <> 'schemas'
                                  AND NOT starts_with(entity, '_') AND NOT starts_with(entity, '.')) THEN 'no_raw_folder'
            WHEN c.last_watermark > l.latest_change THEN 'ahead_of_data'
            ELSE 'ok' END AS status
FROM control_state c LEFT JOIN latest l ON l.entity = c.entity
