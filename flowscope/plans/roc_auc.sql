-- Area under the ROC curve per version and split: attack/benign pairs ranked right, ties half.
WITH s AS (
    SELECT model_version, split, score, CASE WHEN upper(Label) = 'BENIGN' THEN 0 ELSE 1 END AS y
    FROM flow_scores
), c AS (
    SELECT model_version, split, score, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY ALL
), r AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version, split ORDER BY score
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
    FROM c
)
SELECT model_version::INTEGER AS model_version, split,
       sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_before + neg / 2e0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE)
            ELSE 0e0 END AS roc_auc
FROM r GROUP BY model_version, split
