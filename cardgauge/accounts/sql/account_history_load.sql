-- An overview of the authorisation attributes over the whole history.
SELECT orig_account_nbr, sales_cnt, sales_amt, sales_amt_std, declined_cnt, total_payment, last_amt_1, last_amt_10,
    last_ts_1, last_ts_10, last_vaa_1, last_r3_1, last_ems_1,
    sale_per_day_7d, sale_amt_per_day_30d, declined_cnt_30d, inquiry_cnt_90d, cvv2_fail_cnt_30d, avs_fail_amt_90d,
    high_risk_cnt_7d, secure_attempt_amt_1d, watched_amt_90d, gibberish_cnt_90d, world_cnt_share_90d,
    online_cnt_share_30d, cross_border_amt_share_60d, ticket_mean_30d, ticket_std_30d, entry_modes_30d, mccs_90d,
    top_mcc_90d, top_mcc_amt_per_day_90d, top_entry_30d, entry_shift_30d, top_country_1d, sale_amt_per_day_std_30d,
    new_merchant_amt_1d, ticket_change_7d, ticket_acceleration_30d, $run_day AS as_of_date
FROM window_attributes
JOIN account_lifetime_totals USING (orig_account_nbr)
JOIN account_last_ten USING (orig_account_nbr)
