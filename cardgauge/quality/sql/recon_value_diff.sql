-- The statements that differ between May and June 2024.
SELECT current_account_nbr,
    CASE WHEN dev.file_month IS NULL THEN 'only_qa' WHEN qa.file_month IS NULL THEN 'only_dev' ELSE 'changed' END AS diff_type,
    qa.external_status AS qa_external_status, dev.external_status AS dev_external_status,
    qa.credit_limit_amt AS qa_credit_limit_amt, dev.credit_limit_amt AS dev_credit_limit_amt,
    qa.writeoff_amt AS qa_writeoff_amt, dev.writeoff_amt AS dev_writeoff_amt
FROM (SELECT * FROM statement_versions WHERE file_month = '2024-05') AS qa
FULL JOIN (SELECT * FROM statement_versions WHERE file_month = '2024-06') AS dev USING (current_account_nbr)
WHERE qa.compared IS DISTINCT FROM dev.compared
