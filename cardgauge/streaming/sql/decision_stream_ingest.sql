-- One row per message under its arrival day.
SELECT tran_id, auth_decline_rsn_cd, auth_decision_response, transaction_date, status, engine_status,
    msg_ts::DATE AS as_of_date
FROM parsed_messages
