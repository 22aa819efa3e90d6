-- As the first load, except that servicing and prefix attributes exist only for accounts with authorisations.
SELECT * REPLACE (
    if(sales_cnt IS NULL, NULL, passive_fail_30d) AS passive_fail_30d,
    if(sales_cnt IS NULL, NULL, chg_total_90d) AS chg_total_90d,
    if(sales_cnt IS NULL, NULL, bin6_non_tnf_claims_90d) AS bin6_non_tnf_claims_90d,
    if(sales_cnt IS NULL, NULL, bin6_auth_amt_30d) AS bin6_auth_amt_30d
)
FROM account_first_load
