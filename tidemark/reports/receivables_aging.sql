WITH lines AS (SELECT DISTINCT ON (rec_id) * FROM journal_lines ORDER BY rec_id, row_version DESC),
headers AS (SELECT DISTINCT ON (journal_num) * FROM journal_headers ORDER BY journal_num, row_version DESC, rec_id DESC),
amounts AS (
  SELECT l.rec_id, account, l.currency, txn_date, debit - credit AS amount
  FROM lines l JOIN headers h ON l.journal_num = h.journal_num AND h.posted
  WHERE NOT l.is_deleted AND account_type = 'Cust' AND txn_date <= DATE '2024-06-30'
),
settled AS (
  SELECT *, greatest(amount, 0) AS charge,
    coalesce(sum(greatest(amount, 0)) OVER (PARTITION BY account, currency ORDER BY txn_date, rec_id), 0) AS charged,
    sum(greatest(-amount, 0)) OVER (PARTITION BY account, currency) AS paid
  FROM amounts
),
open AS (SELECT *, greatest(least(charge, charged - paid), 0) AS unsettled, DATE '2024-06-30' - txn_date AS age FROM settled)
SELECT account, open.currency, any_value(c.name) AS customer_name,
  coalesce(sum(unsettled) FILTER (age <= 30), 0)::DECIMAL(28,2) AS days_0_30,
  coalesce(sum(unsettled) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(28,2) AS days_31_60,
  coalesce(sum(unsettled) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(28,2) AS days_61_90,
  coalesce(sum(unsettled) FILTER (age > 90), 0)::DECIMAL(28,2) AS days_over_90,
  greatest(max(paid) - sum(charge), 0)::DECIMAL(28,2) AS unapplied
FROM open LEFT JOIN customer_accounts c ON c.snapshot = 2 AND c.account_num = account
GROUP BY account, open.currency
HAVING sum(unsettled) > 0 OR max(paid) > sum(charge)
