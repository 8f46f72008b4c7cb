-- The dashboard feed over the 200 newest events, every type.
WITH recent AS (SELECT * FROM security_events ORDER BY id DESC LIMIT 200)
SELECT id, timestamp, client_ip, event_type, status_code, threat_probability, is_attack,
       id IN (SELECT id FROM export_ledger) AS exported
FROM recent
