-- One keyed record per non-null field of each web message.
WITH f AS (
    SELECT msg_offset, topic, CAST(epoch_us(msg_ts) // 1000 AS VARCHAR) AS ms, coalesce(data.url, '') AS url,
        unnest([{'key': 'ip', 'v': data.ip}, {'key': 'browser', 'v': data.browser}, {'key': 'source', 'v': data.source},
                {'key': 'url', 'v': data.url}, {'key': 'requestType', 'v': data.requestType}]) AS r
    FROM web_messages
)
SELECT msg_offset, topic, r.key AS key, ms || '_' || url || ':' || r.v AS value FROM f WHERE r.v IS NOT NULL
