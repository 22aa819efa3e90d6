-- Purchases per day, declines and inquiries.
SELECT orig_account_nbr,
    count(*) FILTER (outcome = 'approved' AND age <= 1) / 1 AS sale_per_day_1d,
    count(*) FILTER (outcome = 'approved' AND age <= 7) / 7 AS sale_per_day_7d,
    count(*) FILTER (outcome = 'approved' AND age <= 30) / 30 AS sale_per_day_30d,
    count(*) FILTER (outcome = 'approved' AND age <= 60) / 60 AS sale_per_day_60d,
    count(*) FILTER (outcome = 'approved' AND age <= 90) / 90 AS sale_per_day_90d,
    coalesce(sum(tran_amount) FILTER (outcome = 'approved' AND age <= 1), 0) / 1 AS sale_amt_per_day_1d,
    coalesce(sum(tran_amount) FILTER (outcome = 'approved' AND age <= 7), 0) / 7 AS sale_amt_per_day_7d,
    coalesce(sum(tran_amount) FILTER (outcome = 'approved' AND age <= 30), 0) / 30 AS sale_amt_per_day_30d,
    coalesce(sum(tran_amount) FILTER (outcome = 'approved' AND age <= 60), 0) / 60 AS sale_amt_per_day_60d,
    coalesce(sum(tran_amount) FILTER (outcome = 'approved' AND age <= 90), 0) / 90 AS sale_amt_per_day_90d,
    count(*) FILTER (outcome = 'declined' AND age <= 1) AS declined_cnt_1d,
    count(*) FILTER (outcome = 'declined' AND age <= 2) AS declined_cnt_2d,
    count(*) FILTER (outcome = 'declined' AND age <= 7) AS declined_cnt_7d,
    count(*) FILTER (outcome = 'declined' AND age <= 30) AS declined_cnt_30d,
    count(*) FILTER (outcome = 'declined' AND age <= 60) AS declined_cnt_60d,
    count(*) FILTER (outcome = 'declined' AND age <= 90) AS declined_cnt_90d,
    count(*) FILTER (outcome = 'inquiry' AND age <= 1) AS inquiry_cnt_1d,
    count(*) FILTER (outcome = 'inquiry' AND age <= 2) AS inquiry_cnt_2d,
    count(*) FILTER (outcome = 'inquiry' AND age <= 7) AS inquiry_cnt_7d,
    count(*) FILTER (outcome = 'inquiry' AND age <= 30) AS inquiry_cnt_30d,
    count(*) FILTER (outcome = 'inquiry' AND age <= 60) AS inquiry_cnt_60d,
    count(*) FILTER (outcome = 'inquiry' AND age <= 90) AS inquiry_cnt_90d
FROM account_auths
GROUP BY ALL
