-- An overview of the wide account rows assembled from full history.
WITH holders AS (
    SELECT orig_account_nbr, max(cust_total_loss_amt) AS cust_total_loss_amt, max(cust_same_day_flag) AS cust_same_day_flag
    FROM account_customer_losses
    GROUP BY ALL
)
SELECT orig_account_nbr, customer_ids, tokens, card_network, open_date,
    round(balance::DECIMAL(38, 6), 2)::DOUBLE AS balance,
    round(utilization::DECIMAL(38, 6), 2)::DOUBLE AS utilization,
    round(original_credit_limit::DECIMAL(38, 6), 2)::DOUBLE AS original_credit_limit,
    sales_cnt,
    round(sales_amt::DECIMAL(38, 6), 2)::DOUBLE AS sales_amt,
    round(sales_amt_std::DECIMAL(38, 6), 2)::DOUBLE AS sales_amt_std,
    non_tnf_claims,
    round(last_amt_1::DECIMAL(38, 6), 2)::DOUBLE AS last_amt_1,
    last_ts_10, sale_per_day_7d, declined_cnt_30d, inquiry_cnt_60d, inquiry_cnt_90d, cvv2_fail_cnt_30d, high_risk_cnt_7d,
    round(watched_amt_90d::DECIMAL(38, 6), 2)::DOUBLE AS watched_amt_90d,
    gibberish_cnt_90d,
    round(world_cnt_share_90d::DECIMAL(38, 6), 2)::DOUBLE AS world_cnt_share_90d,
    round(online_cnt_share_30d::DECIMAL(38, 6), 2)::DOUBLE AS online_cnt_share_30d,
    round(ticket_std_30d::DECIMAL(38, 6), 2)::DOUBLE AS ticket_std_30d,
    mccs_90d, top_mcc_amt_per_day_90d, top_entry_30d, top_country_1d, sale_amt_per_day_std_30d,
    round(new_merchant_amt_1d::DECIMAL(38, 6), 2)::DOUBLE AS new_merchant_amt_1d,
    round(ticket_change_7d::DECIMAL(38, 6), 2)::DOUBLE AS ticket_change_7d,
    passive_fail_30d, chg_total_90d, bin6_non_tnf_claims_90d,
    round(bin6_auth_amt_30d::DECIMAL(38, 6), 2)::DOUBLE AS bin6_auth_amt_30d,
    round(cust_total_loss_amt::DECIMAL(38, 6), 2)::DOUBLE AS cust_total_loss_amt,
    cust_same_day_flag,
    sales_cnt / ($run_day - least(open_date, DATE '2024-03-01')) AS sale_per_day_life,
    totals.sales_amt / ($run_day - least(open_date, DATE '2024-03-01')) AS sale_amt_per_day_life,
    rule_score, $run_day AS as_of_date
FROM account_card_rollup
JOIN account_credit_position USING (orig_account_nbr)
JOIN account_rule_score USING (orig_account_nbr)
JOIN account_surroundings USING (orig_account_nbr)
JOIN holders USING (orig_account_nbr)
LEFT JOIN window_attributes USING (orig_account_nbr)
LEFT JOIN account_lifetime_totals AS totals USING (orig_account_nbr)
LEFT JOIN account_last_ten USING (orig_account_nbr)
LEFT JOIN account_claim_totals USING (orig_account_nbr)
