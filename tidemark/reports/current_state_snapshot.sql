-- Latest version per rec_id (copies count once); records whose latest version is a delete are dropped.
SELECT rec_id, company, journal_num, voucher, main_account, posting_date, posting_type, amount_mst, amount_cur,
       currency, dims, description, is_deleted, row_version, modified_at, landed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_id ORDER BY row_version DESC) AS rn
    FROM ledger_entries
) t
WHERE rn = 1 AND NOT coalesce(is_deleted, false)
