-- Journal numbers of lines and ledger entries with no journal header, and their row counts.
SELECT entity, journal_num, count(*) AS rows
FROM (
    SELECT 'ledger_entries' AS entity, journal_num FROM ledger_entries
    UNION ALL SELECT 'journal_lines', journal_num FROM journal_lines
) t
WHERE journal_num NOT IN (SELECT journal_num FROM journal_headers WHERE journal_num IS NOT NULL)
GROUP BY entity, journal_num
