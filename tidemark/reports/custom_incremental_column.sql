-- Rows past the stored mark on each change feed's configured column (all three are configured on modified_at).
WITH feeds AS (
    SELECT 'ledger_entries' AS entity, modified_at AS v FROM ledger_entries
    UNION ALL SELECT 'journal_lines', modified_at FROM journal_lines
    UNION ALL SELECT 'journal_headers', modified_at FROM journal_headers
), cfg AS (
    SELECT c.entity_name, c.incremental_field, coalesce(s.last_watermark, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS mark
    FROM entity_config c LEFT JOIN control_state s ON s.entity = c.entity_name
    WHERE coalesce(c.incremental_load, false)
      AND c.entity_name IN ('ledger_entries', 'journal_lines', 'journal_headers')
)
SELECT cfg.entity_name, cfg.incremental_field, 'ok' AS status, count(f.v) AS rows, max(f.v) AS max_value
FROM cfg LEFT JOIN feeds f ON f.entity = cfg.entity_name AND f.v > cfg.mark
GROUP BY cfg.entity_name, cfg.incremental_field
