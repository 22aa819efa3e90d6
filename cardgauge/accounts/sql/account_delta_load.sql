-- The account state, computed afresh from the whole history.
SELECT COLUMNS(lambda name: name NOT SIMILAR TO 'last_(vaa|r3|ems)_.*'),
    [*COLUMNS('^last_vaa_')] AS last_vaa,
    [*COLUMNS('^last_r3_')] AS last_r3,
    [*COLUMNS('^last_ems_')] AS last_ems,
    $run_day AS as_of_date
FROM live_accounts
LEFT JOIN account_lifetime_totals USING (orig_account_nbr)
LEFT JOIN account_claim_totals USING (orig_account_nbr)
LEFT JOIN account_last_ten USING (orig_account_nbr)
WHERE sales_cnt IS NOT NULL OR tnf_claims IS NOT NULL
