-- Each customer's day against the latest of three stored profiles up to that day.
WITH profiles AS (
    SELECT DATE '2024-07-13' AS profile_day, * FROM customer_profile_load__2024_07_13
    UNION ALL SELECT DATE '2024-07-15', * FROM customer_profile_load__2024_07_15
    UNION ALL SELECT DATE '2024-07-16', * FROM customer_profile_load__2024_07_16
), screened AS (
    SELECT card_token, tran_date, tran_amount,
        list_max([day FOR day IN [DATE '2024-07-13', DATE '2024-07-15', DATE '2024-07-16'] IF day <= tran_date])
            AS profile_day
    FROM auth_normalize
    WHERE trancode IN ('MA', 'MD', 'MS', 'CA', 'CD', 'CS') AND tran_amount IS NOT NULL
)
SELECT customer_id, tran_date, profile_day, count(*) AS tran_cnt, max(tran_amount) AS max_amt,
    (max_amt::DECIMAL(20, 2) - amt_mean_30d) / nullif(amt_std_30d, 0) AS amt_score,
    (tran_cnt - daily_cnt_mean_30d) / nullif(daily_cnt_std_30d, 0) AS cnt_score
FROM screened
JOIN (SELECT DISTINCT * EXCLUDE (current_account_nbr, orig_account_nbr) FROM profiles) USING (profile_day, card_token)
GROUP BY customer_id, tran_date, profile_day, amt_mean_30d, amt_std_30d, daily_cnt_mean_30d, daily_cnt_std_30d
