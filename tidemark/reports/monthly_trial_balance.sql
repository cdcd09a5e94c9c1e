WITH latest AS (
  SELECT DISTINCT ON (rec_id) * FROM ledger_entries ORDER BY rec_id, row_version DESC
),
entries AS (SELECT *, date_trunc('month', posting_date)::DATE AS month FROM latest WHERE NOT is_deleted),
months AS (SELECT DISTINCT month FROM entries)
SELECT m.month, company, main_account,
  coalesce(sum(amount_mst) FILTER (e.month < m.month), 0)::DECIMAL(28,2) AS opening,
  coalesce(sum(amount_mst) FILTER (e.month = m.month AND amount_mst > 0), 0)::DECIMAL(28,2) AS debit,
  coalesce(-sum(amount_mst) FILTER (e.month = m.month AND amount_mst < 0), 0)::DECIMAL(28,2) AS credit,
  sum(amount_mst)::DECIMAL(28,2) AS closing
FROM months m JOIN entries e ON e.month <= m.month
GROUP BY m.month, company, main_account
