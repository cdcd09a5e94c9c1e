-- Stored mark of every listed entity, the epoch when it has no control row or a NULL one.
WITH entities AS (
    SELECT DISTINCT regexp_extract(path, '^([^/]+)/.', 1) AS entity FROM landing_files
)
SELECT e.entity, coalesce(c.last_watermark, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS watermark
FROM entities e LEFT JOIN control_state c ON c.entity = e.entity
WHERE e.entity <> '' AND e.entity <> 'schemas' AND NOT starts_with(e.entity, '_') AND NOT starts_with(e.entity, '.')
