-- Non-monetary changes by kind, each as the list of its five window counts.
WITH events AS (
    SELECT DISTINCT change.* EXCLUDE (as_of_date), orig_account_nbr
    FROM clean_changes AS change
    JOIN account_xref_load USING (card_token)
    WHERE $run_day - as_of_date BETWEEN 1 AND 90
), windows AS (
    SELECT DISTINCT orig_account_nbr, unnest([1, 7, 30, 60, 90]) AS days
    FROM account_xref_load
    WHERE orig_account_nbr IS NOT NULL
), counted AS (
    SELECT windows.orig_account_nbr, days,
        count(*) FILTER (transaction_code = '7') AS chg_address,
        count(*) FILTER (transaction_code = '793') AS chg_email,
        count(*) FILTER (transaction_code = '37') AS chg_home_phone,
        count(*) FILTER (transaction_code = '56') AS chg_business_phone,
        count(*) FILTER (transaction_code = '200') AS chg_rush_card,
        count(*) FILTER (transaction_code = '110') AS chg_new_card,
        count(*) FILTER (transaction_code = '42') AS chg_pin,
        count(*) FILTER (transaction_code = '136') AS chg_maiden_name,
        count(*) FILTER (transaction_code = '9') AS chg_credit_line,
        count(*) FILTER (transaction_code IN ('36', '189')) AS chg_birth_date,
        count(*) FILTER (transaction_code IN ('31', '33')) AS chg_name,
        count(*) FILTER (transaction_code IN ('35', '220')) AS chg_ssn,
        count(tran_dt) AS chg_total
    FROM windows
    LEFT JOIN events ON events.orig_account_nbr = windows.orig_account_nbr AND $run_day - tran_dt <= days
    GROUP BY ALL
)
SELECT orig_account_nbr, list(COLUMNS('^chg_.*') ORDER BY days) AS '\0' FROM counted GROUP BY orig_account_nbr
