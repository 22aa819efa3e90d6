-- Fraud claim cases by card, holder and queue.
WITH links AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (record_modification_ts)), ' '), '') AS '\0', record_modification_ts
    FROM claim_accounts
), latest AS (
    SELECT * FROM links
    WHERE possible_fraud_cd != 'N'
    QUALIFY rank() OVER (PARTITION BY case_id, card_token ORDER BY record_modification_ts DESC NULLS LAST) = 1
), queued AS (
    SELECT *, trim(unnest(queue_group_ids), ' ') AS group_id FROM claim_summaries
)
SELECT DISTINCT customer_id, orig_account_nbr, current_account_nbr, card_token, case_id,
    nullif(trim(loss_type_cd, ' '), '') AS loss_type_cd, possible_fraud_cd, group_id,
    reported_dt::DATE AS reported_date, open_ts::DATE AS open_date, close_ts::DATE AS close_date,
    reopen_ts::DATE AS reopen_date, gross_fraud_amt::DOUBLE AS gross_fraud_amt, net_fraud_amt::DOUBLE AS net_fraud_amt
FROM latest
JOIN queued USING (case_id)
JOIN account_xref_load USING (card_token)
WHERE group_id NOT IN ('', '*4', '15')
