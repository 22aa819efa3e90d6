-- The encrypted profile table once decrypted: one row per customer and card number.
SELECT DISTINCT published.* EXCLUDE (card_token), card_number, right(card_number, 4) AS card_last4
FROM profile_publish_tokenized AS published
JOIN card_of_token USING (card_token)
