-- Every record of the six log topics with its arrival date.
SELECT 'ad_click_log' AS topic, msg_offset, msg_ts, CAST(msg_ts AS DATE) AS arrival_date, value FROM ad_click_log
UNION ALL SELECT 'visit_log', msg_offset, msg_ts, CAST(msg_ts AS DATE), value FROM visit_log
UNION ALL SELECT 'access_log', msg_offset, msg_ts, CAST(msg_ts AS DATE), value FROM access_log
UNION ALL SELECT 'item_log', msg_offset, msg_ts, CAST(msg_ts AS DATE), value FROM item_log
UNION ALL SELECT 'user_events', msg_offset, msg_ts, CAST(msg_ts AS DATE), value FROM user_events
UNION ALL SELECT 'word_feed', msg_offset, msg_ts, CAST(msg_ts AS DATE), value FROM word_feed
