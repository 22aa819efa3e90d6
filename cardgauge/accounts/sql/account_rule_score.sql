-- Warning signs and the rule score.
WITH inputs AS (
    SELECT orig_account_nbr, card_network, coalesce(COLUMNS('^(balance|non_tnf_claims|.*(_cnt|_per_day)_.*)$'), 0) AS '\0'
    FROM account_card_rollup
    LEFT JOIN account_share_ratios USING (orig_account_nbr)
    LEFT JOIN account_auth_velocity USING (orig_account_nbr)
    LEFT JOIN account_daily_volatility USING (orig_account_nbr)
    LEFT JOIN account_top_mcc USING (orig_account_nbr)
    LEFT JOIN account_claim_totals USING (orig_account_nbr)
    LEFT JOIN account_credit_position USING (orig_account_nbr)
)
SELECT orig_account_nbr,
    (inquiry_cnt_60d >= 1)::INT + (online_cnt_share_30d >= 0.005)::INT + (sale_per_day_7d > 0.5)::INT
        + (declined_cnt_30d >= 1)::INT AS indicators,
    CASE WHEN world_cnt_share_90d < 0.005 THEN (card_network != 'PLCC')::INT
         WHEN balance > 1.49 AND balance < 41 AND sale_amt_per_day_std_30d > 2.33 AND sale_amt_per_day_std_30d < 2.59
             AND top_mcc_amt_per_day_90d < 0.185 AND inquiry_cnt_90d >= 1 THEN 5
         WHEN non_tnf_claims >= 10 OR (non_tnf_claims >= 6 AND indicators >= 2) THEN 4
         WHEN non_tnf_claims >= 4 AND indicators >= 3 THEN 3
         ELSE 2 END AS rule_score
FROM inputs
