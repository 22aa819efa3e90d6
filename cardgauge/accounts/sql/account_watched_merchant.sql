-- Authorisations at the watched merchant of the sample feeds.
WITH marked AS (
    SELECT *, outcome IN ('approved', 'declined') AND lower(merchant_name) = 'hanthera plus' AS watched
    FROM account_auths
)
SELECT orig_account_nbr,
    count(*) FILTER (watched AND age <= 1) AS watched_cnt_1d,
    count(*) FILTER (watched AND age <= 7) AS watched_cnt_7d,
    count(*) FILTER (watched AND age <= 30) AS watched_cnt_30d,
    count(*) FILTER (watched AND age <= 60) AS watched_cnt_60d,
    count(*) FILTER (watched AND age <= 90) AS watched_cnt_90d,
    coalesce(sum(tran_amount) FILTER (watched AND age <= 1), 0)::DOUBLE AS watched_amt_1d,
    coalesce(sum(tran_amount) FILTER (watched AND age <= 7), 0)::DOUBLE AS watched_amt_7d,
    coalesce(sum(tran_amount) FILTER (watched AND age <= 30), 0)::DOUBLE AS watched_amt_30d,
    coalesce(sum(tran_amount) FILTER (watched AND age <= 60), 0)::DOUBLE AS watched_amt_60d,
    coalesce(sum(tran_amount) FILTER (watched AND age <= 90), 0)::DOUBLE AS watched_amt_90d
FROM marked
GROUP BY ALL
