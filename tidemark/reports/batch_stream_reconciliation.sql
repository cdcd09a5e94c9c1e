-- Per change feed: all rows (stream) versus rows a daily batch load takes, and the skipped rows by cause.
WITH feeds AS (
    SELECT 'ledger_entries' AS entity, modified_at, landed_at FROM ledger_entries
    UNION ALL SELECT 'journal_lines', modified_at, landed_at FROM journal_lines
    UNION ALL SELECT 'journal_headers', modified_at, landed_at FROM journal_headers
), days AS (
    SELECT entity, CAST(timezone('UTC', landed_at) AS DATE) AS d,
           max(modified_at) FILTER (WHERE modified_at > TIMESTAMPTZ '1970-01-01 00:00:00+00') AS dmax
    FROM feeds GROUP BY 1, 2
), marks AS (
    SELECT entity, d, coalesce(max(dmax) OVER (PARTITION BY entity ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                               TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w
    FROM days
), tagged AS (
    SELECT f.entity, coalesce(f.modified_at > m.w, false) AS loads,
           f.modified_at IS NULL OR f.modified_at <= TIMESTAMPTZ '1970-01-01 00:00:00+00' AS no_time
    FROM feeds f JOIN marks m ON m.entity = f.entity AND m.d = CAST(timezone('UTC', f.landed_at) AS DATE)
)
SELECT entity, count(*) AS stream_rows, count(*) FILTER (WHERE loads) AS batch_rows,
       count(*) FILTER (WHERE NOT loads AND NOT no_time) AS missed_late,
       count(*) FILTER (WHERE NOT loads AND no_time) AS missed_no_time
FROM tagged GROUP BY entity
