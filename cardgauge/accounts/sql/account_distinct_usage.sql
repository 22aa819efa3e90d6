-- Different entry modes and merchant categories among purchases.
SELECT orig_account_nbr,
    count(DISTINCT entry_mode) FILTER (outcome = 'approved' AND age <= 1) AS entry_modes_1d,
    count(DISTINCT entry_mode) FILTER (outcome = 'approved' AND age <= 7) AS entry_modes_7d,
    count(DISTINCT entry_mode) FILTER (outcome = 'approved' AND age <= 30) AS entry_modes_30d,
    count(DISTINCT entry_mode) FILTER (outcome = 'approved' AND age <= 60) AS entry_modes_60d,
    count(DISTINCT entry_mode) FILTER (outcome = 'approved' AND age <= 90) AS entry_modes_90d,
    count(DISTINCT mcc) FILTER (outcome = 'approved' AND age <= 1) AS mccs_1d,
    count(DISTINCT mcc) FILTER (outcome = 'approved' AND age <= 7) AS mccs_7d,
    count(DISTINCT mcc) FILTER (outcome = 'approved' AND age <= 30) AS mccs_30d,
    count(DISTINCT mcc) FILTER (outcome = 'approved' AND age <= 60) AS mccs_60d,
    count(DISTINCT mcc) FILTER (outcome = 'approved' AND age <= 90) AS mccs_90d
FROM account_auths
GROUP BY ALL
