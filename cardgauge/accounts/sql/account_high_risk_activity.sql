-- Crypto, other high-risk and authenticated online authorisations.
WITH marked AS (
    SELECT *, special_cond = '7' AS crypto, special_cond IS NOT NULL AS high_risk,
        regexp_matches(aav_ctrl, '^([Hh]|[Kk][CcEe])') OR ecom_ind = '06' AS secure_attempt,
        country_cd = '840' AND (ucaf_cd IN ('211', '212') OR ecom_ind IN ('05', '06')) AS secure_home
    FROM account_auths
)
SELECT orig_account_nbr,
    count(*) FILTER (crypto AND age <= 1) AS crypto_cnt_1d,
    count(*) FILTER (crypto AND age <= 7) AS crypto_cnt_7d,
    count(*) FILTER (high_risk AND age <= 1) AS high_risk_cnt_1d,
    count(*) FILTER (high_risk AND age <= 7) AS high_risk_cnt_7d,
    coalesce(sum(tran_amount) FILTER (crypto AND age <= 1), 0)::DOUBLE AS crypto_amt_1d,
    coalesce(sum(tran_amount) FILTER (crypto AND age <= 7), 0)::DOUBLE AS crypto_amt_7d,
    count(*) FILTER (secure_attempt AND age <= 1) AS secure_attempt_cnt_1d,
    count(*) FILTER (secure_home AND age <= 1) AS secure_home_cnt_1d,
    coalesce(sum(tran_amount) FILTER (secure_attempt AND age <= 1), 0)::DOUBLE AS secure_attempt_amt_1d,
    coalesce(sum(tran_amount) FILTER (secure_home AND age <= 1), 0)::DOUBLE AS secure_home_amt_1d
FROM marked
GROUP BY ALL
