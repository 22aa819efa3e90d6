-- Every card with its tokens and confidently matched customers.
SELECT DISTINCT
    identity.customer_id, account.current_account_nbr, orig_account_nbr, card_token, bin,
    if(open_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(open_date AS DATE), NULL) AS open_date,
    if(last_plastic_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(last_plastic_date AS DATE), NULL) AS last_plastic_date,
    if(nbr_of_cards_current SIMILAR TO '-?\d+', try_cast(nbr_of_cards_current AS INT), NULL) AS nbr_of_cards_current,
    repeat('0', 4 - length(sys)) || sys AS sys,
    external_status, external_status_reason_code, card_activation_flag, logical_application_key
FROM clean_accounts AS account
LEFT JOIN clean_tokens AS vault ON vault.current_account_nbr = account.current_account_nbr
LEFT JOIN card_identities AS identity
    ON trim(identity.current_account_nbr, ' ') = vault.current_account_nbr AND identity.match_score >= 80
