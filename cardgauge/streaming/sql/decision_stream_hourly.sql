-- Messages and transactions per hour, response and reason.
SELECT date_trunc('hour', event_ts) AS hour_start, auth_decision_response, auth_decline_rsn_cd,
    count(*) AS message_cnt, count(DISTINCT tran_id) AS tran_cnt
FROM parsed_messages
WHERE tran_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
