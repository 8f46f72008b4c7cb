-- Test performance per version and exact label text, at each version's stored threshold.
WITH d AS (
    SELECT s.model_version, s.Label,
           CASE WHEN upper(s.Label) = 'BENIGN' THEN 0 ELSE 1 END AS y,
           CASE WHEN s.score >= coalesce(v.threshold, 5e-1) THEN 1 ELSE 0 END AS p
    FROM flow_scores s LEFT JOIN model_versions v USING (model_version)
    WHERE s.split = 'test'
), c AS (
    SELECT model_version, Label, count(*) AS n,
           count(*) FILTER (WHERE y = 1) AS ta, count(*) FILTER (WHERE y = 0) AS tb,
           count(*) FILTER (WHERE p = 1) AS pa,
           count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn
    FROM d GROUP BY ALL
), r AS (
    SELECT *,
           CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp::DOUBLE / (tp + fp) END AS prec,
           CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp::DOUBLE / (tp + fn) END AS rec
    FROM c
)
SELECT model_version::INTEGER AS model_version, Label,
       n::BIGINT AS sample_count, ta::BIGINT AS true_attacks, tb::BIGINT AS true_benign,
       pa::BIGINT AS predicted_attacks, rec AS recall, prec AS precision,
       CASE WHEN prec + rec = 0 THEN 0e0 ELSE 2e0 * prec * rec / (prec + rec) END AS f1,
       CASE WHEN n = 0 THEN 0e0 ELSE (tp + tn)::DOUBLE / n END AS accuracy
FROM r
