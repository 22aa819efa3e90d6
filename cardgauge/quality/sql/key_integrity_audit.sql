-- Null, blank, known and unknown card keys per feed.
WITH used AS (
    SELECT 'card_auths' AS table_name, 'token' AS kind, trim(card_token, ' ') AS card_key FROM card_auths
    UNION ALL SELECT 'claim_accounts', 'token', trim(card_token, ' ') FROM claim_accounts
    UNION ALL SELECT 'maintenance_events', 'token', trim(card_token, ' ') FROM maintenance_events
    UNION ALL SELECT 'card_tokens', 'number', trim(current_account_nbr, ' ') FROM card_tokens
    UNION ALL SELECT 'card_identities', 'number', trim(current_account_nbr, ' ') FROM card_identities
    UNION ALL SELECT 'card_statements', 'number', trim(current_account_nbr, ' ') FROM card_statements
), known AS (
    SELECT 'token' AS kind, card_token AS card_key, true AS is_known FROM clean_tokens
    UNION
    SELECT 'number', current_account_nbr, true FROM clean_accounts
)
SELECT table_name, count(kind) AS total_rows, count(kind) FILTER (card_key IS NULL) AS null_rows,
    count(*) FILTER (card_key = '') AS blank_rows, count(is_known) AS matched_rows,
    count(*) FILTER (card_key != '' AND is_known IS NULL) AS orphan_rows,
    count(DISTINCT card_key) FILTER (card_key != '' AND is_known IS NULL) AS orphan_keys
FROM (
    SELECT unnest(['card_auths', 'claim_accounts', 'maintenance_events', 'card_tokens', 'card_identities',
        'card_statements']) AS table_name)
LEFT JOIN used USING (table_name)
LEFT JOIN known USING (kind, card_key)
GROUP BY ALL
