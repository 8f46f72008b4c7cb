-- Block or pass each gateway request and name its threat type.
WITH r AS (
    SELECT g.request_id, g.threat_probability AS p, coalesce(v.threshold, 5e-1) AS t,
           lower(coalesce(g.headers['x-attack'], '')) AS a,
           lower(coalesce(g.headers['x-flag'], '')) AS f
    FROM gateway_requests g LEFT JOIN model_versions v USING (model_version)
), k AS (
    SELECT *, (contains(a, 'scan') OR contains(f, 'syn')) AS scan, contains(a, 'flood') AS flood FROM r
), d AS (
    SELECT *, (scan OR flood) AS forced, (scan OR flood OR p >= t) AS attack FROM k
)
SELECT request_id,
       CASE WHEN attack THEN 1 ELSE 0 END::INTEGER AS is_attack,
       CASE WHEN forced AND round(p::DECIMAL(38, 18), 4)::DOUBLE < 999e-3 THEN 999e-3 ELSE round(p::DECIMAL(38, 18), 4)::DOUBLE END AS threat_probability,
       CASE WHEN NOT attack THEN 'BENIGN'
            WHEN scan THEN 'SYN_PORT_SCAN'
            WHEN flood OR contains(a, 'dos') THEN 'DOS_EXPLOIT_FLOOD'
            ELSE 'MALICIOUS_FLOW' END AS event_type,
       CASE WHEN attack THEN 403 ELSE 200 END::INTEGER AS status_code
FROM d
