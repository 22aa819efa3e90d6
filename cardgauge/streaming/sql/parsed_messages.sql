-- The fields of each decision message; all null unless it is a complete JSON object.
SELECT msg_offset, msg_partition, msg_ts,
    body ->> '$.tran_id' AS tran_id,
    body ->> '$.auth_decline_rsn_cd' AS auth_decline_rsn_cd,
    body ->> '$.auth_decision_response' AS auth_decision_response,
    body ->> '$.transaction_date' AS transaction_date,
    body ->> '$.status' AS status,
    body ->> '$.engine_status' AS engine_status,
    if((body ->> '$.eventTimestamp') SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ',
        try_strptime(body ->> '$.eventTimestamp', '%Y-%m-%dT%H:%M:%SZ'), NULL) AS event_ts
FROM (SELECT *, if(json_valid(msg_value), msg_value, NULL) AS body FROM decision_messages)
