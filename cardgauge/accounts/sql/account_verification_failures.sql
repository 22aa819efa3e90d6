-- Failed security-code and address checks.
SELECT orig_account_nbr,
    count(*) FILTER (cvv2_failed AND age <= 1) AS cvv2_fail_cnt_1d,
    count(*) FILTER (cvv2_failed AND age <= 2) AS cvv2_fail_cnt_2d,
    count(*) FILTER (cvv2_failed AND age <= 7) AS cvv2_fail_cnt_7d,
    count(*) FILTER (cvv2_failed AND age <= 30) AS cvv2_fail_cnt_30d,
    count(*) FILTER (cvv2_failed AND age <= 60) AS cvv2_fail_cnt_60d,
    count(*) FILTER (cvv2_failed AND age <= 90) AS cvv2_fail_cnt_90d,
    count(*) FILTER (avs_failed AND age <= 1) AS avs_fail_cnt_1d,
    count(*) FILTER (avs_failed AND age <= 2) AS avs_fail_cnt_2d,
    count(*) FILTER (avs_failed AND age <= 7) AS avs_fail_cnt_7d,
    count(*) FILTER (avs_failed AND age <= 30) AS avs_fail_cnt_30d,
    count(*) FILTER (avs_failed AND age <= 60) AS avs_fail_cnt_60d,
    count(*) FILTER (avs_failed AND age <= 90) AS avs_fail_cnt_90d,
    coalesce(sum(tran_amount) FILTER (cvv2_failed AND age <= 1), 0)::DOUBLE AS cvv2_fail_amt_1d,
    coalesce(sum(tran_amount) FILTER (cvv2_failed AND age <= 2), 0)::DOUBLE AS cvv2_fail_amt_2d,
    coalesce(sum(tran_amount) FILTER (cvv2_failed AND age <= 7), 0)::DOUBLE AS cvv2_fail_amt_7d,
    coalesce(sum(tran_amount) FILTER (cvv2_failed AND age <= 30), 0)::DOUBLE AS cvv2_fail_amt_30d,
    coalesce(sum(tran_amount) FILTER (cvv2_failed AND age <= 60), 0)::DOUBLE AS cvv2_fail_amt_60d,
    coalesce(sum(tran_amount) FILTER (cvv2_failed AND age <= 90), 0)::DOUBLE AS cvv2_fail_amt_90d,
    coalesce(sum(tran_amount) FILTER (avs_failed AND age <= 1), 0)::DOUBLE AS avs_fail_amt_1d,
    coalesce(sum(tran_amount) FILTER (avs_failed AND age <= 2), 0)::DOUBLE AS avs_fail_amt_2d,
    coalesce(sum(tran_amount) FILTER (avs_failed AND age <= 7), 0)::DOUBLE AS avs_fail_amt_7d,
    coalesce(sum(tran_amount) FILTER (avs_failed AND age <= 30), 0)::DOUBLE AS avs_fail_amt_30d,
    coalesce(sum(tran_amount) FILTER (avs_failed AND age <= 60), 0)::DOUBLE AS avs_fail_amt_60d,
    coalesce(sum(tran_amount) FILTER (avs_failed AND age <= 90), 0)::DOUBLE AS avs_fail_amt_90d
FROM (SELECT *, cvv2_outcome SIMILAR TO '0*1' AS cvv2_failed, avs_outcome SIMILAR TO '0*1' AS avs_failed FROM account_auths)
GROUP BY ALL
