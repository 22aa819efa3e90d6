-- Deviation of daily purchase counts and spend, with every idle day written out as 0.
WITH calendar AS (
    SELECT orig_account_nbr, unnest(range(1, 91)) AS age FROM (SELECT DISTINCT orig_account_nbr FROM account_auths)
), days AS (
    SELECT orig_account_nbr, age, count(tran_amount) AS sale, coalesce(sum(tran_amount), 0) AS sale_amt
    FROM calendar
    LEFT JOIN (SELECT * FROM account_auths WHERE outcome = 'approved') USING (orig_account_nbr, age)
    GROUP BY ALL
)
SELECT orig_account_nbr,
    if(bool_or(sale > 0 AND age <= 30), stddev_pop(sale) FILTER (age <= 30), NULL) AS sale_per_day_std_30d,
    if(bool_or(sale > 0 AND age <= 60), stddev_pop(sale) FILTER (age <= 60), NULL) AS sale_per_day_std_60d,
    if(bool_or(sale > 0 AND age <= 90), stddev_pop(sale) FILTER (age <= 90), NULL) AS sale_per_day_std_90d,
    if(bool_or(sale > 0 AND age <= 30), stddev_pop(sale_amt) FILTER (age <= 30), NULL) AS sale_amt_per_day_std_30d,
    if(bool_or(sale > 0 AND age <= 60), stddev_pop(sale_amt) FILTER (age <= 60), NULL) AS sale_amt_per_day_std_60d,
    if(bool_or(sale > 0 AND age <= 90), stddev_pop(sale_amt) FILTER (age <= 90), NULL) AS sale_amt_per_day_std_90d
FROM days
GROUP BY ALL
