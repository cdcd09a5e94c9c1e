-- Ledger entries with main_account, amount_mst, amount_cur and modified_at renamed.
SELECT rec_id, company, journal_num, voucher, main_account AS account, posting_date, posting_type,
       amount_mst AS amount_accounting, amount_cur AS amount_transaction, currency, dims, description, is_deleted,
       row_version, modified_at AS changed_at, landed_at
FROM ledger_entries
