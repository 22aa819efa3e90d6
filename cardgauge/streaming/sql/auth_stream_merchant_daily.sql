-- Authorisations and declines per merchant and day.
SELECT merchant_id, tran_date, count(*) AS auth_cnt, count(*) FILTER (outcome = 'declined') AS declined_cnt,
    coalesce(sum(tran_amount), 0)::DOUBLE AS auth_amt,
    coalesce(sum(tran_amount) FILTER (outcome = 'declined'), 0)::DOUBLE AS declined_amt
FROM auth_normalize
WHERE outcome IN ('approved', 'declined') AND merchant_id IS NOT NULL AND tran_date IS NOT NULL
GROUP BY ALL
