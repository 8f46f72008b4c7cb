-- Attack rows, missed rows and recall per version and attack label on test rows.
SELECT s.model_version::INTEGER AS model_version, s.Label,
       count(*)::BIGINT AS attacks,
       count(*) FILTER (WHERE s.score < coalesce(v.threshold, 5e-1))::BIGINT AS missed,
       (count(*) - count(*) FILTER (WHERE s.score < coalesce(v.threshold, 5e-1)))::DOUBLE / count(*) AS recall
FROM flow_scores s LEFT JOIN model_versions v USING (model_version)
WHERE s.split = 'test' AND upper(s.Label) <> 'BENIGN'
GROUP BY s.model_version, s.Label
