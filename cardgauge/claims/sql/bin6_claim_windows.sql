-- Recent claims per six-digit card prefix.
WITH cases AS (
    SELECT DISTINCT bin6, case_id, loss_type_cd = '03' AS tnf, loss_type_cd != '03' AS non_tnf,
        $run_day - reported_date AS age, gross_fraud_amt::DECIMAL(20, 2) AS gross
    FROM claim_case_load
    JOIN card_of_token USING (card_token)
    WHERE reported_date < $run_day
)
SELECT bin6,
    count(*) FILTER (tnf AND age <= 1) AS bin6_tnf_claims_1d,
    count(*) FILTER (tnf AND age <= 7) AS bin6_tnf_claims_7d,
    count(*) FILTER (tnf AND age <= 30) AS bin6_tnf_claims_30d,
    count(*) FILTER (tnf AND age <= 60) AS bin6_tnf_claims_60d,
    count(*) FILTER (tnf AND age <= 90) AS bin6_tnf_claims_90d,
    count(*) FILTER (non_tnf AND age <= 1) AS bin6_non_tnf_claims_1d,
    count(*) FILTER (non_tnf AND age <= 7) AS bin6_non_tnf_claims_7d,
    count(*) FILTER (non_tnf AND age <= 30) AS bin6_non_tnf_claims_30d,
    count(*) FILTER (non_tnf AND age <= 60) AS bin6_non_tnf_claims_60d,
    count(*) FILTER (non_tnf AND age <= 90) AS bin6_non_tnf_claims_90d,
    coalesce(sum(gross) FILTER (tnf AND age <= 1), 0)::DOUBLE AS bin6_tnf_gross_amt_1d,
    coalesce(sum(gross) FILTER (tnf AND age <= 7), 0)::DOUBLE AS bin6_tnf_gross_amt_7d,
    coalesce(sum(gross) FILTER (tnf AND age <= 30), 0)::DOUBLE AS bin6_tnf_gross_amt_30d,
    coalesce(sum(gross) FILTER (tnf AND age <= 60), 0)::DOUBLE AS bin6_tnf_gross_amt_60d,
    coalesce(sum(gross) FILTER (tnf AND age <= 90), 0)::DOUBLE AS bin6_tnf_gross_amt_90d,
    coalesce(sum(gross) FILTER (non_tnf AND age <= 1), 0)::DOUBLE AS bin6_non_tnf_gross_amt_1d,
    coalesce(sum(gross) FILTER (non_tnf AND age <= 7), 0)::DOUBLE AS bin6_non_tnf_gross_amt_7d,
    coalesce(sum(gross) FILTER (non_tnf AND age <= 30), 0)::DOUBLE AS bin6_non_tnf_gross_amt_30d,
    coalesce(sum(gross) FILTER (non_tnf AND age <= 60), 0)::DOUBLE AS bin6_non_tnf_gross_amt_60d,
    coalesce(sum(gross) FILTER (non_tnf AND age <= 90), 0)::DOUBLE AS bin6_non_tnf_gross_amt_90d
FROM cases
GROUP BY ALL
