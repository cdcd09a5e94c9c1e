-- Per change feed and top-level column: rows, NULL rows (a struct is NULL only itself), first landed_at with a value.
SELECT 'ledger_entries' AS entity, 'rec_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "rec_id" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "rec_id" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'company' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "company" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "company" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'journal_num' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "journal_num" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "journal_num" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'voucher' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "voucher" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "voucher" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'main_account' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "main_account" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "main_account" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'posting_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "posting_date" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "posting_date" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'posting_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "posting_type" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "posting_type" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'amount_mst' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "amount_mst" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "amount_mst" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'amount_cur' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "amount_cur" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "amount_cur" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "currency" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "currency" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'dims' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "dims" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "dims" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "description" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "description" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'is_deleted' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "is_deleted" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "is_deleted" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'row_version' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "row_version" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "row_version" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'modified_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "modified_at" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "modified_at" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'ledger_entries' AS entity, 'landed_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "landed_at" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "landed_at" IS NOT NULL) AS first_filled_landed_at FROM ledger_entries
UNION ALL SELECT 'journal_lines' AS entity, 'rec_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "rec_id" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "rec_id" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'journal_num' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "journal_num" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "journal_num" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'line_num' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "line_num" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "line_num" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'company' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "company" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "company" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'account_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "account_type" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "account_type" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'account' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "account" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "account" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'offset_account' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "offset_account" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "offset_account" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'debit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "debit" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "debit" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'credit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "credit" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "credit" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "currency" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "currency" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'txn_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "txn_date" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "txn_date" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'txt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "txt" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "txt" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'tax_group' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "tax_group" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "tax_group" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'is_deleted' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "is_deleted" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "is_deleted" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'row_version' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "row_version" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "row_version" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'modified_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "modified_at" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "modified_at" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_lines' AS entity, 'landed_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "landed_at" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "landed_at" IS NOT NULL) AS first_filled_landed_at FROM journal_lines
UNION ALL SELECT 'journal_headers' AS entity, 'journal_num' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "journal_num" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "journal_num" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
UNION ALL SELECT 'journal_headers' AS entity, 'rec_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "rec_id" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "rec_id" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
UNION ALL SELECT 'journal_headers' AS entity, 'company' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "company" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "company" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
UNION ALL SELECT 'journal_headers' AS entity, 'journal_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "journal_type" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "journal_type" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
UNION ALL SELECT 'journal_headers' AS entity, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "name" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "name" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
UNION ALL SELECT 'journal_headers' AS entity, 'posted' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "posted" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "posted" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
UNION ALL SELECT 'journal_headers' AS entity, 'posted_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "posted_at" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "posted_at" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
UNION ALL SELECT 'journal_headers' AS entity, 'created_by' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "created_by" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "created_by" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
UNION ALL SELECT 'journal_headers' AS entity, 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "created_at" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "created_at" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
UNION ALL SELECT 'journal_headers' AS entity, 'row_version' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "row_version" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "row_version" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
UNION ALL SELECT 'journal_headers' AS entity, 'modified_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "modified_at" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "modified_at" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
UNION ALL SELECT 'journal_headers' AS entity, 'landed_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "landed_at" IS NULL) AS null_rows, min(landed_at) FILTER (WHERE "landed_at" IS NOT NULL) AS first_filled_landed_at FROM journal_headers
