-- Fraudulent charges by card and holder of their case.
WITH charges AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (transaction_dt, transaction_amt)), ' '), '') AS '\0',
        transaction_dt, round(transaction_amt, 2)::DECIMAL(19, 2) AS transaction_amt
    FROM claim_transactions
)
SELECT DISTINCT customer_id, orig_account_nbr, current_account_nbr, card_token, case_id, loss_type_cd, auth_trace_nr,
    currency_cd, transaction_dt, transaction_amt, merchant_name, merchant_id, sic_cd AS mcc, $run_day AS as_of_date
FROM charges
JOIN claim_case_load USING (case_id)
WHERE fraud_type_cd = 'F'
