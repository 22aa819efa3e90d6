-- Each customer's 30-day profile on every card they used.
WITH recent AS (
    SELECT *, $run_day - tran_date AS age
    FROM auth_normalize
    WHERE trancode IN ('MA', 'MD', 'MS', 'CA', 'CD', 'CS') AND age BETWEEN 1 AND 31 AND as_of_date >= $run_day - 31
), held AS (
    SELECT * FROM recent JOIN (SELECT DISTINCT customer_id, card_token FROM account_xref_load) USING (card_token)
), amounts AS (
    SELECT customer_id,
        avg(tran_amount) FILTER (age <= 30) AS amt_mean,
        stddev_pop(tran_amount) FILTER (age <= 30) AS amt_std,
        count(tran_amount) FILTER (age <= 30) AS tran_cnt_30d,
        count(*) FILTER (age = 1) AS tran_cnt_prev_day,
        if(bool_or(age = 1 AND strategy != '55'
            AND country_cd NOT IN ('840', '124', '316', '581', '583', '584', '585', '630', '850', '882')), 'Y', 'N')
            AS foreign_prev_day
    FROM held
    GROUP BY ALL
), days AS (
    SELECT customer_id, avg(priced) AS daily_cnt_mean, stddev_pop(priced) AS daily_cnt_std
    FROM (SELECT customer_id, age, count(tran_amount) AS priced FROM held WHERE age >= 2 GROUP BY ALL)
    GROUP BY ALL
)
SELECT DISTINCT customer_id, current_account_nbr, orig_account_nbr, card_token,
    round(coalesce(amt_mean, 0)::DECIMAL(30, 6), 2)::DECIMAL(18, 2) AS amt_mean_30d,
    round(coalesce(amt_std, 0)::DECIMAL(30, 6), 2)::DECIMAL(18, 2) AS amt_std_30d,
    round(coalesce(daily_cnt_mean, 0)::DECIMAL(30, 6), 2)::DECIMAL(18, 2) AS daily_cnt_mean_30d,
    round(coalesce(daily_cnt_std, 0)::DECIMAL(30, 6), 2)::DECIMAL(18, 2) AS daily_cnt_std_30d,
    tran_cnt_30d, tran_cnt_prev_day, foreign_prev_day
FROM account_xref_load
JOIN amounts USING (customer_id)
LEFT JOIN days USING (customer_id)
WHERE card_token IN (SELECT card_token FROM recent)
