-- Authorisations at merchants with a flagged name.
WITH marked AS (
    SELECT *, merchant_name IN (SELECT merchant_name FROM merchant_gibberish_load WHERE gibberish_flag) AS flagged
    FROM account_auths
)
SELECT orig_account_nbr,
    count(*) FILTER (flagged AND age <= 1) AS gibberish_cnt_1d,
    count(*) FILTER (flagged AND age <= 2) AS gibberish_cnt_2d,
    count(*) FILTER (flagged AND age <= 7) AS gibberish_cnt_7d,
    count(*) FILTER (flagged AND age <= 30) AS gibberish_cnt_30d,
    count(*) FILTER (flagged AND age <= 60) AS gibberish_cnt_60d,
    count(*) FILTER (flagged AND age <= 90) AS gibberish_cnt_90d,
    coalesce(sum(tran_amount) FILTER (flagged AND age <= 1), 0)::DOUBLE AS gibberish_amt_1d,
    coalesce(sum(tran_amount) FILTER (flagged AND age <= 2), 0)::DOUBLE AS gibberish_amt_2d,
    coalesce(sum(tran_amount) FILTER (flagged AND age <= 7), 0)::DOUBLE AS gibberish_amt_7d,
    coalesce(sum(tran_amount) FILTER (flagged AND age <= 30), 0)::DOUBLE AS gibberish_amt_30d,
    coalesce(sum(tran_amount) FILTER (flagged AND age <= 60), 0)::DOUBLE AS gibberish_amt_60d,
    coalesce(sum(tran_amount) FILTER (flagged AND age <= 90), 0)::DOUBLE AS gibberish_amt_90d
FROM marked
GROUP BY ALL
