-- Authorisations and fraud cases per twelve-digit card prefix.
WITH auths AS (
    SELECT bin12,
        count(*) FILTER (age <= 1) AS auth_1d,
        count(*) FILTER (age <= 7) AS auth_7d,
        count(*) FILTER (age <= 30) AS auth_30d,
        count(*) FILTER (age <= 60) AS auth_60d,
        count(*) FILTER (age <= 90) AS auth_90d,
        coalesce(sum(amount) FILTER (age <= 1), 0)::DOUBLE AS auth_amt_1d,
        coalesce(sum(amount) FILTER (age <= 7), 0)::DOUBLE AS auth_amt_7d,
        coalesce(sum(amount) FILTER (age <= 30), 0)::DOUBLE AS auth_amt_30d,
        coalesce(sum(amount) FILTER (age <= 60), 0)::DOUBLE AS auth_amt_60d,
        coalesce(sum(amount) FILTER (age <= 90), 0)::DOUBLE AS auth_amt_90d
    FROM risk_auths
    WHERE merchant_id IS NOT NULL
    GROUP BY ALL
), frauds AS (
    SELECT bin12,
        count(*) FILTER (age <= 1) AS fraud_1d,
        count(*) FILTER (age <= 7) AS fraud_7d,
        count(*) FILTER (age <= 30) AS fraud_30d,
        count(*) FILTER (age <= 60) AS fraud_60d,
        count(*) FILTER (age <= 90) AS fraud_90d,
        coalesce(sum(amount) FILTER (age <= 1), 0)::DOUBLE AS fraud_amt_1d,
        coalesce(sum(amount) FILTER (age <= 7), 0)::DOUBLE AS fraud_amt_7d,
        coalesce(sum(amount) FILTER (age <= 30), 0)::DOUBLE AS fraud_amt_30d,
        coalesce(sum(amount) FILTER (age <= 60), 0)::DOUBLE AS fraud_amt_60d,
        coalesce(sum(amount) FILTER (age <= 90), 0)::DOUBLE AS fraud_amt_90d
    FROM (SELECT DISTINCT bin12, case_id, age, amount FROM risk_cases)
    GROUP BY ALL
)
SELECT *, $run_day AS as_of_date
FROM auths
FULL JOIN frauds USING (bin12)
WHERE bin12 IS NOT NULL
