-- Caller checks, changes of details, and the risk of each account's greatest BIN.
SELECT *, chg_address[3] AS chg_address_30d, chg_rush_card[2] AS chg_rush_card_7d, chg_total[5] AS chg_total_90d
FROM (SELECT orig_account_nbr, max(bin) AS bin6 FROM account_xref_load GROUP BY ALL)
JOIN account_caller_checks USING (orig_account_nbr)
JOIN account_maintenance_counts USING (orig_account_nbr)
LEFT JOIN bin6_claim_windows USING (bin6)
LEFT JOIN bin6_auth_velocity USING (bin6)
