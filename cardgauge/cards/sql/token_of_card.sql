-- The least token of each card number.
SELECT current_account_nbr, min(card_token) AS card_token FROM clean_tokens GROUP BY ALL
