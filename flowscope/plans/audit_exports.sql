WITH exports AS (
    SELECT id, count(DISTINCT batch_id) AS batches FROM export_ledger GROUP BY id
)
SELECT
    CAST(e."timestamp" AS DATE) AS event_date,
    count(*) FILTER (WHERE e.is_attack = 1) AS attacks,
    count(*) FILTER (WHERE e.is_attack = 1 AND x.id IS NULL) AS pending_attacks,
    count(x.id) AS exported,
    count(*) FILTER (WHERE x.batches > 1) AS exported_again
FROM security_events e
FULL JOIN exports x ON e.id = x.id
GROUP BY 1
