-- Ledger rows changed strictly after the stored ledger_entries mark.
SELECT l.*
FROM ledger_entries l, (SELECT coalesce(max(last_watermark), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w
                        FROM control_state WHERE entity = 'ledger_entries') m
WHERE l.modified_at > m.w
