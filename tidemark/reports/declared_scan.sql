-- Ledger entries through their declared schema, which lists all sixteen raw columns in raw order.
SELECT rec_id, company, journal_num, voucher, main_account, posting_date, posting_type, amount_mst, amount_cur,
       currency, dims, description, is_deleted, row_version, modified_at, landed_at
FROM ledger_entries
