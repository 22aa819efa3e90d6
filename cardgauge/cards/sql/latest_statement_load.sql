-- Each card's latest statements of the two most recent months, with its accounts.
WITH statements AS (
    SELECT nullif(trim(COLUMNS(*), ' '), '') AS '\0' FROM card_statements
), latest AS (
    SELECT *, if(billing_cycle_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(billing_cycle_date AS DATE), NULL) AS billed
    FROM statements
    WHERE current_account_nbr IS NOT NULL
      AND file_month IN (strftime($run_day, '%Y-%m'), strftime($run_day - INTERVAL 1 MONTH, '%Y-%m'))
    QUALIFY rank() OVER (PARTITION BY portfolio, current_account_nbr ORDER BY billed DESC NULLS LAST) = 1
)
SELECT DISTINCT
    orig_account_nbr, current_account_nbr, latest.external_status,
    if(writeoff_amt SIMILAR TO '-?\d+(\.\d+)?', try_cast(writeoff_amt AS DOUBLE), NULL) AS writeoff_amt,
    if(credit_limit_amt SIMILAR TO '-?\d+(\.\d+)?', try_cast(credit_limit_amt AS DOUBLE), NULL) AS credit_limit_amt,
    if(curr_mnth_balance_amt SIMILAR TO '-?\d+(\.\d+)?', try_cast(curr_mnth_balance_amt AS DOUBLE), NULL) AS curr_mnth_balance_amt
FROM latest
LEFT JOIN clean_accounts USING (current_account_nbr)
