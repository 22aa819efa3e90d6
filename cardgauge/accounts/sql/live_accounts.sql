-- The real accounts that have an open card.
SELECT DISTINCT orig_account_nbr
FROM clean_accounts
WHERE orig_account_nbr != '0000000000000000' AND (external_status = 'A' OR external_status IS NULL)
