-- Nulls per numeric flow column (text measurements parsed), non-zero counts only.
WITH parsed AS (
    SELECT record_id,
           source_file,
           Flow_ID,
           Source_IP,
           Source_Port,
           Destination_IP,
           Destination_Port,
           Protocol,
           Timestamp,
           Flow_Duration,
           Total_Fwd_Packets,
           Total_Backward_Packets,
           Total_Length_of_Fwd_Packets,
           Total_Length_of_Bwd_Packets,
           Fwd_Packet_Length_Max,
           Fwd_Packet_Length_Min,
           Fwd_Packet_Length_Mean,
           Fwd_Packet_Length_Std,
           Bwd_Packet_Length_Max,
           Bwd_Packet_Length_Min,
           Bwd_Packet_Length_Mean,
           Bwd_Packet_Length_Std,
           CASE WHEN Flow_Bytes_s IN ('', 'NA', 'null', 'NaN', 'Infinity', '-Infinity', 'inf', '-inf') THEN NULL ELSE TRY_CAST(Flow_Bytes_s AS DOUBLE) END AS Flow_Bytes_s,
           CASE WHEN Flow_Packets_s IN ('', 'NA', 'null', 'NaN', 'Infinity', '-Infinity', 'inf', '-inf') THEN NULL ELSE TRY_CAST(Flow_Packets_s AS DOUBLE) END AS Flow_Packets_s,
           Flow_IAT_Mean,
           Flow_IAT_Std,
           Flow_IAT_Max,
           Flow_IAT_Min,
           Fwd_IAT_Total,
           Fwd_IAT_Mean,
           Fwd_IAT_Std,
           Fwd_IAT_Max,
           Fwd_IAT_Min,
           Bwd_IAT_Total,
           Bwd_IAT_Mean,
           Bwd_IAT_Std,
           Bwd_IAT_Max,
           Bwd_IAT_Min,
           Fwd_PSH_Flags,
           Bwd_PSH_Flags,
           Fwd_URG_Flags,
           Bwd_URG_Flags,
           Fwd_Header_Length,
           Bwd_Header_Length,
           Fwd_Packets_s,
           Bwd_Packets_s,
           Min_Packet_Length,
           Max_Packet_Length,
           Packet_Length_Mean,
           Packet_Length_Std,
           Packet_Length_Variance,
           FIN_Flag_Count,
           SYN_Flag_Count,
           RST_Flag_Count,
           PSH_Flag_Count,
           ACK_Flag_Count,
           URG_Flag_Count,
           CWE_Flag_Count,
           ECE_Flag_Count,
           Down_Up_Ratio,
           Average_Packet_Size,
           Avg_Fwd_Segment_Size,
           Avg_Bwd_Segment_Size,
           Fwd_Header_Length_dup,
           Fwd_Avg_Bytes_Bulk,
           Fwd_Avg_Packets_Bulk,
           Fwd_Avg_Bulk_Rate,
           Bwd_Avg_Bytes_Bulk,
           Bwd_Avg_Packets_Bulk,
           Bwd_Avg_Bulk_Rate,
           Subflow_Fwd_Packets,
           Subflow_Fwd_Bytes,
           Subflow_Bwd_Packets,
           Subflow_Bwd_Bytes,
           Init_Win_bytes_forward,
           Init_Win_bytes_backward,
           act_data_pkt_fwd,
           min_seg_size_forward,
           Active_Mean,
           Active_Std,
           Active_Max,
           Active_Min,
           Idle_Mean,
           Idle_Std,
           Idle_Max,
           Idle_Min,
           Label
    FROM flow_records
),
counts AS (
    SELECT 'record_id' AS "column", count(*) FILTER (WHERE record_id IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Source_Port' AS "column", count(*) FILTER (WHERE Source_Port IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Destination_Port' AS "column", count(*) FILTER (WHERE Destination_Port IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Protocol' AS "column", count(*) FILTER (WHERE Protocol IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Flow_Duration' AS "column", count(*) FILTER (WHERE Flow_Duration IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Total_Fwd_Packets' AS "column", count(*) FILTER (WHERE Total_Fwd_Packets IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Total_Backward_Packets' AS "column", count(*) FILTER (WHERE Total_Backward_Packets IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Total_Length_of_Fwd_Packets' AS "column", count(*) FILTER (WHERE Total_Length_of_Fwd_Packets IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Total_Length_of_Bwd_Packets' AS "column", count(*) FILTER (WHERE Total_Length_of_Bwd_Packets IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_Packet_Length_Max' AS "column", count(*) FILTER (WHERE Fwd_Packet_Length_Max IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_Packet_Length_Min' AS "column", count(*) FILTER (WHERE Fwd_Packet_Length_Min IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_Packet_Length_Mean' AS "column", count(*) FILTER (WHERE Fwd_Packet_Length_Mean IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_Packet_Length_Std' AS "column", count(*) FILTER (WHERE Fwd_Packet_Length_Std IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_Packet_Length_Max' AS "column", count(*) FILTER (WHERE Bwd_Packet_Length_Max IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_Packet_Length_Min' AS "column", count(*) FILTER (WHERE Bwd_Packet_Length_Min IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_Packet_Length_Mean' AS "column", count(*) FILTER (WHERE Bwd_Packet_Length_Mean IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_Packet_Length_Std' AS "column", count(*) FILTER (WHERE Bwd_Packet_Length_Std IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Flow_Bytes_s' AS "column", count(*) FILTER (WHERE Flow_Bytes_s IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Flow_Packets_s' AS "column", count(*) FILTER (WHERE Flow_Packets_s IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Flow_IAT_Mean' AS "column", count(*) FILTER (WHERE Flow_IAT_Mean IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Flow_IAT_Std' AS "column", count(*) FILTER (WHERE Flow_IAT_Std IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Flow_IAT_Max' AS "column", count(*) FILTER (WHERE Flow_IAT_Max IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Flow_IAT_Min' AS "column", count(*) FILTER (WHERE Flow_IAT_Min IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_IAT_Total' AS "column", count(*) FILTER (WHERE Fwd_IAT_Total IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_IAT_Mean' AS "column", count(*) FILTER (WHERE Fwd_IAT_Mean IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_IAT_Std' AS "column", count(*) FILTER (WHERE Fwd_IAT_Std IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_IAT_Max' AS "column", count(*) FILTER (WHERE Fwd_IAT_Max IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_IAT_Min' AS "column", count(*) FILTER (WHERE Fwd_IAT_Min IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_IAT_Total' AS "column", count(*) FILTER (WHERE Bwd_IAT_Total IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_IAT_Mean' AS "column", count(*) FILTER (WHERE Bwd_IAT_Mean IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_IAT_Std' AS "column", count(*) FILTER (WHERE Bwd_IAT_Std IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_IAT_Max' AS "column", count(*) FILTER (WHERE Bwd_IAT_Max IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_IAT_Min' AS "column", count(*) FILTER (WHERE Bwd_IAT_Min IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_PSH_Flags' AS "column", count(*) FILTER (WHERE Fwd_PSH_Flags IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_PSH_Flags' AS "column", count(*) FILTER (WHERE Bwd_PSH_Flags IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_URG_Flags' AS "column", count(*) FILTER (WHERE Fwd_URG_Flags IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_URG_Flags' AS "column", count(*) FILTER (WHERE Bwd_URG_Flags IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_Header_Length' AS "column", count(*) FILTER (WHERE Fwd_Header_Length IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_Header_Length' AS "column", count(*) FILTER (WHERE Bwd_Header_Length IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_Packets_s' AS "column", count(*) FILTER (WHERE Fwd_Packets_s IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_Packets_s' AS "column", count(*) FILTER (WHERE Bwd_Packets_s IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Min_Packet_Length' AS "column", count(*) FILTER (WHERE Min_Packet_Length IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Max_Packet_Length' AS "column", count(*) FILTER (WHERE Max_Packet_Length IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Packet_Length_Mean' AS "column", count(*) FILTER (WHERE Packet_Length_Mean IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Packet_Length_Std' AS "column", count(*) FILTER (WHERE Packet_Length_Std IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Packet_Length_Variance' AS "column", count(*) FILTER (WHERE Packet_Length_Variance IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'FIN_Flag_Count' AS "column", count(*) FILTER (WHERE FIN_Flag_Count IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'SYN_Flag_Count' AS "column", count(*) FILTER (WHERE SYN_Flag_Count IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'RST_Flag_Count' AS "column", count(*) FILTER (WHERE RST_Flag_Count IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'PSH_Flag_Count' AS "column", count(*) FILTER (WHERE PSH_Flag_Count IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'ACK_Flag_Count' AS "column", count(*) FILTER (WHERE ACK_Flag_Count IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'URG_Flag_Count' AS "column", count(*) FILTER (WHERE URG_Flag_Count IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'CWE_Flag_Count' AS "column", count(*) FILTER (WHERE CWE_Flag_Count IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'ECE_Flag_Count' AS "column", count(*) FILTER (WHERE ECE_Flag_Count IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Down_Up_Ratio' AS "column", count(*) FILTER (WHERE Down_Up_Ratio IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Average_Packet_Size' AS "column", count(*) FILTER (WHERE Average_Packet_Size IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Avg_Fwd_Segment_Size' AS "column", count(*) FILTER (WHERE Avg_Fwd_Segment_Size IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Avg_Bwd_Segment_Size' AS "column", count(*) FILTER (WHERE Avg_Bwd_Segment_Size IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_Header_Length_dup' AS "column", count(*) FILTER (WHERE Fwd_Header_Length_dup IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_Avg_Bytes_Bulk' AS "column", count(*) FILTER (WHERE Fwd_Avg_Bytes_Bulk IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_Avg_Packets_Bulk' AS "column", count(*) FILTER (WHERE Fwd_Avg_Packets_Bulk IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Fwd_Avg_Bulk_Rate' AS "column", count(*) FILTER (WHERE Fwd_Avg_Bulk_Rate IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_Avg_Bytes_Bulk' AS "column", count(*) FILTER (WHERE Bwd_Avg_Bytes_Bulk IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_Avg_Packets_Bulk' AS "column", count(*) FILTER (WHERE Bwd_Avg_Packets_Bulk IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Bwd_Avg_Bulk_Rate' AS "column", count(*) FILTER (WHERE Bwd_Avg_Bulk_Rate IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Subflow_Fwd_Packets' AS "column", count(*) FILTER (WHERE Subflow_Fwd_Packets IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Subflow_Fwd_Bytes' AS "column", count(*) FILTER (WHERE Subflow_Fwd_Bytes IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Subflow_Bwd_Packets' AS "column", count(*) FILTER (WHERE Subflow_Bwd_Packets IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Subflow_Bwd_Bytes' AS "column", count(*) FILTER (WHERE Subflow_Bwd_Bytes IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Init_Win_bytes_forward' AS "column", count(*) FILTER (WHERE Init_Win_bytes_forward IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Init_Win_bytes_backward' AS "column", count(*) FILTER (WHERE Init_Win_bytes_backward IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'act_data_pkt_fwd' AS "column", count(*) FILTER (WHERE act_data_pkt_fwd IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'min_seg_size_forward' AS "column", count(*) FILTER (WHERE min_seg_size_forward IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Active_Mean' AS "column", count(*) FILTER (WHERE Active_Mean IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Active_Std' AS "column", count(*) FILTER (WHERE Active_Std IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Active_Max' AS "column", count(*) FILTER (WHERE Active_Max IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Active_Min' AS "column", count(*) FILTER (WHERE Active_Min IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Idle_Mean' AS "column", count(*) FILTER (WHERE Idle_Mean IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Idle_Std' AS "column", count(*) FILTER (WHERE Idle_Std IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Idle_Max' AS "column", count(*) FILTER (WHERE Idle_Max IS NULL) AS nulls, count(*) AS rows FROM parsed
    UNION ALL SELECT 'Idle_Min' AS "column", count(*) FILTER (WHERE Idle_Min IS NULL) AS nulls, count(*) AS rows FROM parsed
)
SELECT "column", nulls::BIGINT AS nulls, rows::BIGINT AS rows FROM counts WHERE nulls > 0
