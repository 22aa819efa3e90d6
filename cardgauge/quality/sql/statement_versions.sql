-- The distinct statements of each month, over the key and the compared columns.
SELECT DISTINCT file_month, current_account_nbr, external_status, credit_limit_amt, writeoff_amt,
    [external_status, credit_limit_amt, writeoff_amt] AS compared
FROM card_statements
