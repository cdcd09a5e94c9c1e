-- Accounts added, removed or changed (NULL-safe, exact text) between customer snapshots 1 and 2.
WITH b AS (SELECT * FROM customer_accounts WHERE snapshot = 1),
     a AS (SELECT * FROM customer_accounts WHERE snapshot = 2),
     j AS (
         SELECT coalesce(b.account_num, a.account_num) AS account_num, b.account_num IS NULL AS only_after,
                a.account_num IS NULL AS only_before,
                concat_ws(',',
                    CASE WHEN b.company IS DISTINCT FROM a.company THEN 'company' END,
                    CASE WHEN b.name IS DISTINCT FROM a.name THEN 'name' END,
                    CASE WHEN b.cust_group IS DISTINCT FROM a.cust_group THEN 'cust_group' END,
                    CASE WHEN b.currency IS DISTINCT FROM a.currency THEN 'currency' END,
                    CASE WHEN b.credit_limit IS DISTINCT FROM a.credit_limit THEN 'credit_limit' END,
                    CASE WHEN b.blocked IS DISTINCT FROM a.blocked THEN 'blocked' END,
                    CASE WHEN b.email IS DISTINCT FROM a.email THEN 'email' END,
                    CASE WHEN b.created_at IS DISTINCT FROM a.created_at THEN 'created_at' END) AS diffs
         FROM b FULL OUTER JOIN a ON a.account_num = b.account_num
     )
SELECT account_num,
       CASE WHEN only_after THEN 'added' WHEN only_before THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN only_after OR only_before THEN NULL ELSE diffs END AS changed_columns
FROM j
WHERE only_after OR only_before OR diffs <> ''
