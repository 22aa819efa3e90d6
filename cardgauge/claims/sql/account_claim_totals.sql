-- Claims per account by loss type.
WITH cases AS (
    SELECT DISTINCT orig_account_nbr, case_id, loss_type_cd,
        gross_fraud_amt::DECIMAL(20, 2) AS gross, net_fraud_amt::DECIMAL(20, 2) AS net
    FROM claim_case_load
    WHERE reported_date < $run_day AND orig_account_nbr IS NOT NULL
)
SELECT orig_account_nbr,
    count(*) FILTER (loss_type_cd IN ('00', '01')) AS lost_stolen_claims,
    count(*) FILTER (loss_type_cd IN ('02', '04', '05')) AS other_claims,
    count(*) FILTER (loss_type_cd = '06') AS cnp_claims,
    count(*) FILTER (loss_type_cd = '03') AS tnf_claims,
    count(*) FILTER (loss_type_cd != '03') AS non_tnf_claims,
    coalesce(sum(gross) FILTER (loss_type_cd = '03'), 0)::DOUBLE AS tnf_gross_amt,
    coalesce(sum(net) FILTER (loss_type_cd = '03'), 0)::DOUBLE AS tnf_net_amt,
    coalesce(sum(gross) FILTER (loss_type_cd != '03'), 0)::DOUBLE AS non_tnf_gross_amt,
    coalesce(sum(net) FILTER (loss_type_cd != '03'), 0)::DOUBLE AS non_tnf_net_amt
FROM cases
GROUP BY ALL
