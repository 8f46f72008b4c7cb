-- Headline figures over the 200 newest events by id.
WITH recent AS (SELECT * FROM security_events ORDER BY id DESC LIMIT 200),
ex AS (SELECT DISTINCT id FROM export_ledger)
SELECT count(*)::BIGINT AS requests,
       coalesce(sum(coalesce(is_attack, 0)), 0)::BIGINT AS attacks,
       (count(*) - coalesce(sum(coalesce(is_attack, 0)), 0))::BIGINT AS benign,
       CASE WHEN count(*) > 0 THEN 1e2 * coalesce(sum(coalesce(is_attack, 0)), 0) / count(*) ELSE 0e0 END AS attack_pct,
       avg(threat_probability) AS avg_threat_probability,
       count(*) FILTER (WHERE recent.id IN (SELECT id FROM ex))::BIGINT AS exported
FROM recent
