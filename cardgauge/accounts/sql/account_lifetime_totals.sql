-- Approved and declined authorisations and payments over the whole history.
SELECT orig_account_nbr,
    count(*) FILTER (outcome = 'approved') AS sales_cnt,
    coalesce(sum(tran_amount) FILTER (outcome = 'approved'), 0)::DOUBLE AS sales_amt,
    avg(tran_amount) FILTER (outcome = 'approved') AS sales_amt_mean,
    stddev_pop(tran_amount) FILTER (outcome = 'approved') AS sales_amt_std,
    count(*) FILTER (outcome = 'declined') AS declined_cnt,
    coalesce(sum(tran_amount) FILTER (outcome = 'declined'), 0)::DOUBLE AS declined_amt,
    avg(tran_amount) FILTER (outcome = 'declined') AS declined_amt_mean,
    stddev_pop(tran_amount) FILTER (outcome = 'declined') AS declined_amt_std,
    coalesce(sum(total_pay_amt) FILTER (outcome IN ('approved', 'declined')), 0)::DOUBLE AS total_payment
FROM account_auths
GROUP BY ALL
