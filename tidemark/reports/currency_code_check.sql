-- Currency values that are not exactly three capital ASCII letters, with trimmed upper-case form.
SELECT entity, currency, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS normalized, count(*) AS rows
FROM (
    SELECT 'ledger_entries' AS entity, currency FROM ledger_entries
    UNION ALL SELECT 'journal_lines', currency FROM journal_lines
) t
GROUP BY entity, currency
HAVING NOT coalesce(regexp_full_match(currency, '[A-Z]{3}'), false)
