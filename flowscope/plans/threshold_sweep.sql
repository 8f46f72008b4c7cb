-- The chosen objective (Youden's J here) at the 100 evenly spaced cut-offs, on validation rows.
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
), m AS (
    SELECT a.*, tot.P - a.tp AS fn, tot.N - a.fp AS tn FROM a JOIN tot USING (model_version)
)
SELECT model_version::INTEGER AS model_version, round(c::DECIMAL(38, 18), 4)::DOUBLE AS threshold, 'youden_j' AS objective,
       (CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp::DOUBLE / (tp + fn) END)
       + (CASE WHEN tn + fp = 0 THEN 0e0 ELSE tn::DOUBLE / (tn + fp) END) - 1e0 AS value
FROM m
