-- The account dimension with outer spaces stripped and blanks as nulls.
SELECT nullif(trim(COLUMNS(*), ' '), '') AS '\0' FROM card_accounts
