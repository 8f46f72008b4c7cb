-- Every stored score as a decision at its version's threshold (0.5 when none is stored).
SELECT s.model_version::INTEGER AS model_version, s.record_id, s.split, s.score,
       coalesce(v.threshold, 5e-1) AS threshold,
       CASE WHEN s.score >= coalesce(v.threshold, 5e-1) THEN 1 ELSE 0 END::INTEGER AS predicted
FROM flow_scores s LEFT JOIN model_versions v USING (model_version)
