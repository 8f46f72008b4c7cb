WITH attacks AS (
    SELECT *, lag("timestamp") OVER (PARTITION BY client_ip ORDER BY "timestamp", id) AS before
    FROM security_events
    WHERE is_attack = 1
), numbered AS (
    SELECT *,
        sum(CASE WHEN before IS NULL OR "timestamp" - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY client_ip ORDER BY "timestamp", id) AS campaign
    FROM attacks
)
SELECT
    client_ip,
    min("timestamp") AS started_at,
    max("timestamp") AS ended_at,
    count(*) AS attacks,
    count(*) FILTER (WHERE status_code = 403) AS blocked,
    coalesce(list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)), []) AS event_types,
    max(threat_probability) AS max_threat
FROM numbered
GROUP BY client_ip, campaign
