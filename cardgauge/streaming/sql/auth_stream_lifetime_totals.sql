-- The lifetime totals on a run day after every load.
SELECT *
FROM account_lifetime_totals__9999_12_31
JOIN (
    SELECT orig_account_nbr, max(tran_ts) FILTER (outcome IN ('approved', 'declined')) AS last_auth_ts
    FROM account_auths__9999_12_31
    GROUP BY ALL
) USING (orig_account_nbr)
