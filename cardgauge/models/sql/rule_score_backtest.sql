-- The rule scores of 31 May 2024 against the claims of the following 30 days.
WITH later AS (
    SELECT orig_account_nbr, coalesce(sum(net_fraud_amt::DECIMAL(20, 2)), 0) AS net
    FROM (
        SELECT DISTINCT orig_account_nbr, case_id, net_fraud_amt
        FROM claim_case_load
        WHERE reported_date BETWEEN DATE '2024-05-31' AND DATE '2024-06-29')
    GROUP BY ALL
), per_score AS (
    SELECT rule_score::INT AS rule_score, count(orig_account_nbr) AS account_cnt, count(net) AS claimed_cnt,
        coalesce(sum(net), 0)::DOUBLE AS net_amt
    FROM range(6) AS scores(rule_score)
    LEFT JOIN account_rule_score__2024_05_31 USING (rule_score)
    LEFT JOIN later USING (orig_account_nbr)
    GROUP BY ALL
)
SELECT *, claimed_cnt / nullif(account_cnt, 0) AS claim_rate,
    claim_rate / (nullif(sum(claimed_cnt) OVER (), 0) / sum(account_cnt) OVER ()) AS lift
FROM per_score
