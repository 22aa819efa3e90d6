-- Passed and failed caller identity checks by method.
WITH events AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (call_date, event_ms, as_of_date)), ' '), '') AS '\0', event_ms FROM call_events
), checks AS (
    SELECT DISTINCT orig_account_nbr, done.feed, interaction_id, done.event_ms, done.passive_result, done.phone_result,
        done.token_level
    FROM events AS done
    JOIN events AS made USING (interaction_id)
    JOIN account_xref_load AS xref ON xref.card_token = made.card_token
    WHERE made.feed = 'call'
), results AS (
    SELECT orig_account_nbr, ($run_day - DATE '1970-01-01') - floor(event_ms / 86400000) AS age,
        if(feed = '979', passive_result, NULL) AS passive, if(feed = '979', phone_result, NULL) AS phone,
        if(feed = '323', token_level, NULL) AS link, if(feed = '257', token_level, NULL) AS photo
    FROM checks
    WHERE age >= 1
)
SELECT orig_account_nbr,
    count(*) FILTER (passive = '2.0' AND age <= 1) AS passive_pass_1d,
    count(*) FILTER (passive = '2.0' AND age <= 7) AS passive_pass_7d,
    count(*) FILTER (passive = '2.0' AND age <= 30) AS passive_pass_30d,
    count(*) FILTER (passive != '2.0' AND age <= 1) AS passive_fail_1d,
    count(*) FILTER (passive != '2.0' AND age <= 7) AS passive_fail_7d,
    count(*) FILTER (passive != '2.0' AND age <= 30) AS passive_fail_30d,
    count(*) FILTER (phone = '2.0' AND age <= 1) AS phone_pass_1d,
    count(*) FILTER (phone = '2.0' AND age <= 7) AS phone_pass_7d,
    count(*) FILTER (phone = '2.0' AND age <= 30) AS phone_pass_30d,
    count(*) FILTER (phone != '2.0' AND age <= 1) AS phone_fail_1d,
    count(*) FILTER (phone != '2.0' AND age <= 7) AS phone_fail_7d,
    count(*) FILTER (phone != '2.0' AND age <= 30) AS phone_fail_30d,
    count(*) FILTER (link = '2.0' AND age <= 1) AS link_pass_1d,
    count(*) FILTER (link = '2.0' AND age <= 7) AS link_pass_7d,
    count(*) FILTER (link = '2.0' AND age <= 30) AS link_pass_30d,
    count(*) FILTER (link != '2.0' AND age <= 1) AS link_fail_1d,
    count(*) FILTER (link != '2.0' AND age <= 7) AS link_fail_7d,
    count(*) FILTER (link != '2.0' AND age <= 30) AS link_fail_30d,
    count(*) FILTER (photo = '2.0' AND age <= 1) AS photo_pass_1d,
    count(*) FILTER (photo = '2.0' AND age <= 7) AS photo_pass_7d,
    count(*) FILTER (photo = '2.0' AND age <= 30) AS photo_pass_30d,
    count(*) FILTER (photo != '2.0' AND age <= 1) AS photo_fail_1d,
    count(*) FILTER (photo != '2.0' AND age <= 7) AS photo_fail_7d,
    count(*) FILTER (photo != '2.0' AND age <= 30) AS photo_fail_30d
FROM (SELECT DISTINCT orig_account_nbr FROM account_xref_load WHERE orig_account_nbr IS NOT NULL)
LEFT JOIN results USING (orig_account_nbr)
GROUP BY ALL
