-- The leading merchant categories by spend.
SELECT orig_account_nbr,
    max(codes) FILTER (field = 'mcc' AND days = 1) AS top_mcc_1d,
    max(codes) FILTER (field = 'mcc' AND days = 7) AS top_mcc_7d,
    max(codes) FILTER (field = 'mcc' AND days = 30) AS top_mcc_30d,
    max(codes) FILTER (field = 'mcc' AND days = 60) AS top_mcc_60d,
    max(codes) FILTER (field = 'mcc' AND days = 90) AS top_mcc_90d,
    max(per_day) FILTER (field = 'mcc' AND days = 1) AS top_mcc_amt_per_day_1d,
    max(per_day) FILTER (field = 'mcc' AND days = 7) AS top_mcc_amt_per_day_7d,
    max(per_day) FILTER (field = 'mcc' AND days = 30) AS top_mcc_amt_per_day_30d,
    max(per_day) FILTER (field = 'mcc' AND days = 60) AS top_mcc_amt_per_day_60d,
    max(per_day) FILTER (field = 'mcc' AND days = 90) AS top_mcc_amt_per_day_90d
FROM leading_codes
GROUP BY ALL
