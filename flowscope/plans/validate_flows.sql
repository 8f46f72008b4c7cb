-- Rows per distinct label, with the flow table's column count.
SELECT Label AS label, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'flow_records')::INTEGER AS columns_count
FROM flow_records GROUP BY Label
