-- The lowest cut-off with the best Youden's J per version on validation rows.
WITH g AS (
    SELECT k, 1e-2 + k * ((99e-2 - 1e-2) / 99e0) AS c FROM range(100) t(k)
), s AS (
    SELECT model_version, score, CASE WHEN upper(Label) = 'BENIGN' THEN 0 ELSE 1 END AS y
    FROM flow_scores WHERE split = 'validation'
), tot AS (
    SELECT model_version, sum(y) AS P, sum(1 - y) AS N FROM s GROUP BY model_version
), a AS (
    SELECT s.model_version, g.k, g.c,
           sum(CASE WHEN s.score >= g.c THEN s.y ELSE 0 END) AS tp,
           sum(CASE WHEN s.score >= g.c THEN 1 - s.y ELSE 0 END) AS fp
    FROM s CROSS JOIN g GROUP BY s.model_version, g.k, g.c
), v AS (
    SELECT a.model_version, a.k, a.c,
           (CASE WHEN tot.P = 0 THEN 0e0 ELSE a.tp::DOUBLE / tot.P END)
           + (CASE WHEN tot.N = 0 THEN 0e0 ELSE (tot.N - a.fp)::DOUBLE / tot.N END) - 1e0 AS value
    FROM a JOIN tot USING (model_version)
), best AS (
    SELECT model_version, max(value) AS best_value FROM v GROUP BY model_version
), pick AS (
    SELECT v.model_version, min(v.k) AS k, any_value(best.best_value) AS best_value
    FROM v JOIN best USING (model_version) WHERE v.value = best.best_value GROUP BY v.model_version
)
SELECT pick.model_version::INTEGER AS model_version,
       CASE WHEN pick.best_value > -1e0 THEN round(g.c::DECIMAL(38, 18), 4)::DOUBLE ELSE 5e-1 END AS threshold,
       CASE WHEN pick.best_value > -1e0 THEN pick.best_value ELSE -1e0 END AS best_value,
       'youden_j' AS objective
FROM pick JOIN g USING (k)
