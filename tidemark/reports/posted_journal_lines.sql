WITH lines AS (SELECT DISTINCT ON (rec_id) * FROM journal_lines ORDER BY rec_id, row_version DESC),
headers AS (SELECT DISTINCT ON (journal_num) * FROM journal_headers ORDER BY journal_num, row_version DESC, rec_id DESC)
SELECT l.rec_id, l.journal_num, line_num, l.company, journal_type, posted_at, account_type, account, c.name AS customer_name,
  c.cust_group, (debit - credit)::DECIMAL(19,2) AS amount, l.currency, txn_date, txt
FROM lines l JOIN headers h ON l.journal_num = h.journal_num AND h.posted
LEFT JOIN customer_accounts c ON c.snapshot = 2 AND l.account_type = 'Cust' AND c.account_num = l.account
WHERE NOT l.is_deleted
