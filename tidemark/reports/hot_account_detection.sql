-- Main accounts holding at least 5% of the ledger rows, with exact counts.
SELECT main_account, count(*) AS est_rows
FROM ledger_entries
GROUP BY main_account
HAVING count(*) >= 0.05 * (SELECT count(*) FROM ledger_entries)
