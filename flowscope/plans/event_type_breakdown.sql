-- Events per non-null type among the 200 newest, largest first.
WITH recent AS (SELECT * FROM security_events ORDER BY id DESC LIMIT 200)
SELECT event_type, count(*)::BIGINT AS events
FROM recent WHERE event_type IS NOT NULL
GROUP BY event_type ORDER BY events DESC, event_type ASC
