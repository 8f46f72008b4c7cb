-- Recorded latency statistics per version, warm-ups and null timings left out.
-- Values are rounded through DECIMAL, which rounds the exact value (DuckDB's double round
-- can lift a value just below a half-way point). Percentiles interpolate between the sorted values at (n - 1) * p: lo + (hi - lo) * frac.
WITH v AS (
    SELECT model_version, latency_ms AS x,
           row_number() OVER (PARTITION BY model_version ORDER BY latency_ms) - 1 AS i,
           count(*) OVER (PARTITION BY model_version) AS n
    FROM latency_samples
    WHERE NOT warmup AND latency_ms IS NOT NULL
), q AS (
    SELECT model_version, p, (n - 1) * p AS pos FROM (SELECT DISTINCT model_version, n FROM v)
    CROSS JOIN (VALUES (5e-1), (95e-2), (99e-2)) t(p)
), picked AS (
    SELECT q.model_version, q.p,
           max(CASE WHEN v.i = floor(q.pos) THEN v.x END) AS lo,
           max(CASE WHEN v.i = ceil(q.pos) THEN v.x END) AS hi,
           any_value(q.pos - floor(q.pos)) AS frac
    FROM q JOIN v USING (model_version) GROUP BY q.model_version, q.p
), pct AS (
    SELECT model_version,
           max(CASE WHEN p = 5e-1 THEN lo + (hi - lo) * frac END) AS median_ms,
           max(CASE WHEN p = 95e-2 THEN lo + (hi - lo) * frac END) AS p95_ms,
           max(CASE WHEN p = 99e-2 THEN lo + (hi - lo) * frac END) AS p99_ms
    FROM picked GROUP BY model_version
)
SELECT v.model_version::INTEGER AS model_version, count(*)::BIGINT AS samples,
       round((avg(x))::DECIMAL(38, 18), 4)::DOUBLE AS mean_ms,
       round((any_value(pct.median_ms))::DECIMAL(38, 18), 4)::DOUBLE AS median_ms,
       round((any_value(pct.p95_ms))::DECIMAL(38, 18), 4)::DOUBLE AS p95_ms,
       round((any_value(pct.p99_ms))::DECIMAL(38, 18), 4)::DOUBLE AS p99_ms,
       round((min(x))::DECIMAL(38, 18), 4)::DOUBLE AS min_ms, round((max(x))::DECIMAL(38, 18), 4)::DOUBLE AS max_ms
FROM v JOIN pct USING (model_version)
GROUP BY v.model_version
