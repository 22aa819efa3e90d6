-- The newest message of each transaction.
SELECT tran_id, event_ts, auth_decision_response, auth_decline_rsn_cd, status, engine_status,
    count(*) OVER (PARTITION BY tran_id) AS message_cnt
FROM parsed_messages
WHERE tran_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY tran_id ORDER BY event_ts DESC NULLS LAST, msg_ts DESC, msg_partition DESC, msg_offset DESC)
