-- Credit lines, balance, open-to-buy and utilisation.
WITH billed AS (
    SELECT orig_account_nbr, max(credit_limit_amt) AS credit_limit, max(curr_mnth_balance_amt) AS balance
    FROM latest_statement_load
    WHERE external_status = 'A' OR external_status IS NULL
    GROUP BY ALL
)
SELECT orig_account_nbr, credit_limit, balance, credit_limit - balance AS open_to_buy,
    balance / nullif(credit_limit, 0) AS utilization,
    (SELECT max(credit_limit_amt) FROM latest_application_load WHERE logical_application_key = orig_account_nbr)
        AS original_credit_limit
FROM live_accounts
LEFT JOIN billed USING (orig_account_nbr)
