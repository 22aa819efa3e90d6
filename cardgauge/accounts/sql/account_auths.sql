-- The authorisations loaded before the run day, under each live account that has their token.
WITH tokens AS (
    SELECT DISTINCT orig_account_nbr, card_token
    FROM live_accounts
    JOIN clean_accounts USING (orig_account_nbr)
    JOIN clean_tokens USING (current_account_nbr)
)
SELECT orig_account_nbr, ($run_day - tran_date)::INT AS age, auth.*
FROM auth_normalize AS auth
JOIN tokens USING (card_token)
WHERE as_of_date < $run_day
