-- Yesterday's spend at merchants not used in the 90 days before.
SELECT orig_account_nbr, sum(tran_amount) FILTER (is_new)::DOUBLE AS new_merchant_amt_1d
FROM (
    SELECT *, age = 1 AND merchant_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM account_auths AS earlier
        WHERE earlier.orig_account_nbr = auth.orig_account_nbr AND earlier.merchant_id = auth.merchant_id
          AND earlier.age BETWEEN 2 AND 91) AS is_new
    FROM account_auths AS auth)
GROUP BY ALL
