-- Rush-card requests that follow a change of contact details within a week.
WITH events AS (
    SELECT DISTINCT change.* EXCLUDE (as_of_date), orig_account_nbr
    FROM clean_changes AS change
    JOIN account_xref_load USING (card_token)
    WHERE as_of_date < $run_day AND orig_account_nbr != '0000000000000000'
), rushes AS (
    SELECT DISTINCT orig_account_nbr, tran_dt AS rush_date FROM events WHERE transaction_code = '200'
)
SELECT rushes.orig_account_nbr, rush_date, count(*) AS contact_changes, max(tran_dt) AS last_change_date,
    (SELECT min(reported_date) FROM claim_case_load AS claim
     WHERE claim.orig_account_nbr = rushes.orig_account_nbr AND reported_date < $run_day
       AND reported_date - rush_date BETWEEN 0 AND 30) AS first_claim_date
FROM rushes
JOIN events ON events.orig_account_nbr = rushes.orig_account_nbr AND rush_date - tran_dt BETWEEN 0 AND 7
WHERE transaction_code IN ('7', '793', '37', '56')
GROUP BY rushes.orig_account_nbr, rush_date
