-- Days on which a customer reported fraud on several accounts.
WITH cases AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, case_id) = 1 AS is_first
    FROM claim_case_load
    WHERE customer_id IS NOT NULL AND reported_date < $run_day AND orig_account_nbr != '0000000000000000'
)
SELECT customer_id, reported_date, count(DISTINCT orig_account_nbr) AS account_cnt, count(DISTINCT case_id) AS case_cnt,
    list_sort(list(DISTINCT orig_account_nbr)) AS accounts,
    coalesce(sum(gross_fraud_amt::DECIMAL(20, 2)) FILTER (is_first), 0)::DOUBLE AS gross_amt
FROM cases
GROUP BY ALL
HAVING account_cnt >= 2
