-- Each active account's propensity features, and whether it reported fraud in the 30 days from the run day on.
SELECT orig_account_nbr,
    [ln(1 + coalesce(x, 0))
        FOR x IN [declined_cnt_30d, inquiry_cnt_30d, sale_per_day_30d, cvv2_fail_cnt_30d, non_tnf_claims]] AS features,
    EXISTS (
        SELECT 1 FROM claim_case_load AS claim
        WHERE claim.orig_account_nbr = account.orig_account_nbr AND reported_date - $run_day BETWEEN 0 AND 29
    ) AS claimed
FROM account_auth_velocity AS account
JOIN account_verification_failures USING (orig_account_nbr)
LEFT JOIN account_claim_totals USING (orig_account_nbr)
