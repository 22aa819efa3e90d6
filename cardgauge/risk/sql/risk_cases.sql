-- The cases reported in the 90 days before the run day, by card prefix and by merchant charged.
SELECT case_id, merchant_id, merchant_name, mcc, bin6, bin12,
    $run_day - reported_date AS age, net_fraud_amt::DECIMAL(20, 2) AS amount
FROM claim_case_load
JOIN card_of_token USING (card_token)
LEFT JOIN (SELECT * FROM claim_transaction_load WHERE merchant_id IS NOT NULL) USING (case_id, card_token)
WHERE age BETWEEN 1 AND 90
