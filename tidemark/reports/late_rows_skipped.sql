-- Ledger rows a daily load never takes: each landing day meets the largest dated change time of earlier days.
WITH days AS (
    SELECT CAST(timezone('UTC', landed_at) AS DATE) AS d,
           max(modified_at) FILTER (WHERE modified_at > TIMESTAMPTZ '1970-01-01 00:00:00+00') AS dmax
    FROM ledger_entries GROUP BY 1
), marks AS (
    SELECT d, coalesce(max(dmax) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                       TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w
    FROM days
)
SELECT l.rec_id, l.row_version, l.modified_at, l.landed_at, m.w AS mark_at_arrival,
       CASE WHEN l.modified_at IS NULL OR l.modified_at <= TIMESTAMPTZ '1970-01-01 00:00:00+00'
            THEN 'no_change_time' ELSE 'late' END AS reason
FROM ledger_entries l JOIN marks m ON m.d = CAST(timezone('UTC', l.landed_at) AS DATE)
WHERE NOT coalesce(l.modified_at > m.w, false)
