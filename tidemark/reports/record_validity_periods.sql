WITH versions AS (
  SELECT DISTINCT ON (rec_id, row_version) * FROM ledger_entries WHERE modified_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
),
periods AS (
  SELECT *, min(modified_at) OVER (
    PARTITION BY rec_id ORDER BY row_version ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM versions
)
SELECT rec_id, company, journal_num, voucher, main_account, posting_date, posting_type, amount_mst, amount_cur, currency, dims,
  description, row_version, landed_at, modified_at AS valid_from, valid_to
FROM periods WHERE NOT is_deleted AND (valid_to IS NULL OR valid_to > modified_at)
