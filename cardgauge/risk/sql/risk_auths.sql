-- The approved and declined authorisations loaded in the 90 days before the run day.
SELECT merchant_id, merchant_name, mcc, bin6, bin12, $run_day - tran_date AS age, tran_amount AS amount
FROM auth_normalize
LEFT JOIN card_of_token USING (card_token)
WHERE outcome IN ('approved', 'declined') AND $run_day - as_of_date BETWEEN 1 AND 90
