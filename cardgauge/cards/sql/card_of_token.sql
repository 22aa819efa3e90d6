-- The least card number of each token, and its prefixes.
SELECT card_token, min(current_account_nbr) AS card_number, card_number[:6] AS bin6, card_number[:12] AS bin12
FROM clean_tokens
WHERE current_account_nbr IS NOT NULL
GROUP BY card_token
