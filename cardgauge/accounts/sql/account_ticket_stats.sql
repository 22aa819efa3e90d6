-- Mean and deviation of approved amounts.
SELECT orig_account_nbr,
    avg(tran_amount) FILTER (outcome = 'approved' AND age <= 1) AS ticket_mean_1d,
    avg(tran_amount) FILTER (outcome = 'approved' AND age <= 7) AS ticket_mean_7d,
    avg(tran_amount) FILTER (outcome = 'approved' AND age <= 30) AS ticket_mean_30d,
    avg(tran_amount) FILTER (outcome = 'approved' AND age <= 60) AS ticket_mean_60d,
    avg(tran_amount) FILTER (outcome = 'approved' AND age <= 90) AS ticket_mean_90d,
    stddev_pop(tran_amount) FILTER (outcome = 'approved' AND age <= 1) AS ticket_std_1d,
    stddev_pop(tran_amount) FILTER (outcome = 'approved' AND age <= 7) AS ticket_std_7d,
    stddev_pop(tran_amount) FILTER (outcome = 'approved' AND age <= 30) AS ticket_std_30d,
    stddev_pop(tran_amount) FILTER (outcome = 'approved' AND age <= 60) AS ticket_std_60d,
    stddev_pop(tran_amount) FILTER (outcome = 'approved' AND age <= 90) AS ticket_std_90d
FROM account_auths
GROUP BY ALL
