-- An overview of the 1- to 90-day attributes.
SELECT orig_account_nbr,
    sale_per_day_7d, sale_amt_per_day_30d, declined_cnt_30d, inquiry_cnt_90d, cvv2_fail_cnt_30d, avs_fail_amt_90d,
    high_risk_cnt_7d, secure_attempt_amt_1d, watched_amt_90d, gibberish_cnt_90d, world_cnt_share_90d,
    online_cnt_share_30d, cross_border_amt_share_60d, ticket_mean_30d, ticket_std_30d, entry_modes_30d, mccs_90d,
    top_mcc_90d, top_mcc_amt_per_day_90d, top_entry_30d, entry_shift_30d, top_country_1d, sale_amt_per_day_std_30d,
    new_merchant_amt_1d, ticket_change_7d, ticket_acceleration_30d, passive_fail_30d, phone_pass_7d, link_pass_30d,
    photo_fail_30d, chg_address_30d, chg_rush_card_7d, chg_total_90d, bin6_tnf_claims_30d, bin6_non_tnf_claims_90d,
    bin6_non_tnf_gross_amt_90d, bin6_auth_1d, bin6_auth_amt_30d, $run_day AS as_of_date
FROM window_attributes
JOIN account_surroundings USING (orig_account_nbr)
