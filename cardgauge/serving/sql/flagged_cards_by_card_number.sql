-- The encrypted table of flagged cards once decrypted: each card number with the values of its least token.
SELECT published.* EXCLUDE (card_token), card_number, right(card_number, 4) AS card_last4
FROM flagged_cards_publish_tokenized AS published
JOIN card_of_token USING (card_token)
QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY card_token) = 1
