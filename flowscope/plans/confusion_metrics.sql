-- Confusion counts and rates of every version's stored decisions, per split.
WITH decided AS (
    SELECT s.model_version, s.split,
           CASE WHEN upper(s.Label) = 'BENIGN' THEN 0 ELSE 1 END AS y,
           CASE WHEN s.score >= coalesce(v.threshold, 5e-1) THEN 1 ELSE 0 END AS p
    FROM flow_scores s LEFT JOIN model_versions v USING (model_version)
), counts AS (
    SELECT model_version, split,
           count(*) FILTER (WHERE y = 0 AND p = 0) AS tn,
           count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND p = 0) AS fn,
           count(*) FILTER (WHERE y = 1 AND p = 1) AS tp
    FROM decided GROUP BY model_version, split
), rates AS (
    SELECT *,
           CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp::DOUBLE / (tp + fp) END AS prec,
           CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp::DOUBLE / (tp + fn) END AS rec
    FROM counts
)
SELECT model_version::INTEGER AS model_version, split,
       tn::BIGINT AS true_negatives, fp::BIGINT AS false_positives,
       fn::BIGINT AS false_negatives, tp::BIGINT AS true_positives,
       CASE WHEN tn + fp + fn + tp = 0 THEN 0e0 ELSE (tp + tn)::DOUBLE / (tp + tn + fp + fn) END AS accuracy,
       prec AS precision, rec AS recall,
       CASE WHEN prec + rec = 0 THEN 0e0 ELSE 2e0 * prec * rec / (prec + rec) END AS f1,
       CASE WHEN fp + tn = 0 THEN 0e0 ELSE fp::DOUBLE / (fp + tn) END AS false_positive_rate,
       CASE WHEN fn + tp = 0 THEN 0e0 ELSE fn::DOUBLE / (fn + tp) END AS false_negative_rate
FROM rates
