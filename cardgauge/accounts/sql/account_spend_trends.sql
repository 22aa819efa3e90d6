-- Recent mean purchases against the 90-day mean and the preceding period.
WITH means AS (
    SELECT orig_account_nbr,
        avg(tran_amount) FILTER (outcome = 'approved' AND age <= 1) AS mean_1,
        avg(tran_amount) FILTER (outcome = 'approved' AND age <= 7) AS mean_7,
        avg(tran_amount) FILTER (outcome = 'approved' AND age <= 30) AS mean_30,
        avg(tran_amount) FILTER (outcome = 'approved' AND age <= 90) AS mean_90,
        avg(tran_amount) FILTER (outcome = 'approved' AND age BETWEEN 8 AND 14) AS before_7,
        avg(tran_amount) FILTER (outcome = 'approved' AND age BETWEEN 31 AND 60) AS before_30
    FROM account_auths
    GROUP BY ALL
)
SELECT orig_account_nbr,
    if(mean_1 IS NULL AND mean_90 > 0, 0, mean_1 / nullif(mean_90, 0)) AS ticket_change_1d,
    if(mean_7 IS NULL AND mean_90 > 0, 0, mean_7 / nullif(mean_90, 0)) AS ticket_change_7d,
    if(mean_30 IS NULL AND mean_90 > 0, 0, mean_30 / nullif(mean_90, 0)) AS ticket_change_30d,
    coalesce(mean_7 - before_7, mean_7, before_7) AS ticket_acceleration_7d,
    coalesce(mean_30 - before_30, mean_30, before_30) AS ticket_acceleration_30d
FROM means
