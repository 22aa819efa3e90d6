-- All attributes that are computed from the last 90 days of authorisations.
SELECT *
FROM account_auth_velocity
JOIN account_verification_failures USING (orig_account_nbr)
JOIN account_high_risk_activity USING (orig_account_nbr)
JOIN account_watched_merchant USING (orig_account_nbr)
JOIN account_gibberish_activity USING (orig_account_nbr)
JOIN account_share_ratios USING (orig_account_nbr)
JOIN account_ticket_stats USING (orig_account_nbr)
JOIN account_distinct_usage USING (orig_account_nbr)
JOIN account_top_mcc USING (orig_account_nbr)
JOIN account_top_entry_mode USING (orig_account_nbr)
JOIN account_top_country USING (orig_account_nbr)
JOIN account_daily_volatility USING (orig_account_nbr)
JOIN account_new_merchant_spend USING (orig_account_nbr)
JOIN account_spend_trends USING (orig_account_nbr)
