-- Rows kept, dropped as invalid and repeated, per export file.
WITH parsed AS (
    SELECT source_file AS _file, record_id,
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
flagged AS (
    SELECT _file, Destination_Port, Protocol, Flow_Duration, Total_Fwd_Packets, Total_Backward_Packets, Total_Length_of_Fwd_Packets, Total_Length_of_Bwd_Packets, Fwd_Packet_Length_Max, Fwd_Packet_Length_Min, Fwd_Packet_Length_Mean, Fwd_Packet_Length_Std, Bwd_Packet_Length_Max, Bwd_Packet_Length_Min, Bwd_Packet_Length_Mean, Bwd_Packet_Length_Std, Flow_Bytes_s, Flow_Packets_s, Flow_IAT_Mean, Flow_IAT_Std, Flow_IAT_Max, Flow_IAT_Min, Fwd_IAT_Total, Fwd_IAT_Mean, Fwd_IAT_Std, Fwd_IAT_Max, Fwd_IAT_Min, Bwd_IAT_Total, Bwd_IAT_Mean, Bwd_IAT_Std, Bwd_IAT_Max, Bwd_IAT_Min, Fwd_PSH_Flags, Fwd_URG_Flags, Fwd_Header_Length, Bwd_Header_Length, Fwd_Packets_s, Bwd_Packets_s, Min_Packet_Length, Max_Packet_Length, Packet_Length_Mean, Packet_Length_Std, Packet_Length_Variance, FIN_Flag_Count, SYN_Flag_Count, RST_Flag_Count, PSH_Flag_Count, ACK_Flag_Count, URG_Flag_Count, CWE_Flag_Count, ECE_Flag_Count, Down_Up_Ratio, Average_Packet_Size, Fwd_Header_Length_dup, Init_Win_bytes_forward, Init_Win_bytes_backward, act_data_pkt_fwd, min_seg_size_forward, Active_Mean, Active_Std, Active_Max, Active_Min, Idle_Mean, Idle_Std, Idle_Max, Idle_Min, Label, (Destination_Port IS NOT NULL
      AND Protocol IS NOT NULL
      AND Flow_Duration IS NOT NULL
      AND Total_Fwd_Packets IS NOT NULL
      AND Total_Backward_Packets IS NOT NULL
      AND Total_Length_of_Fwd_Packets IS NOT NULL
      AND Total_Length_of_Bwd_Packets IS NOT NULL
      AND Fwd_Packet_Length_Max IS NOT NULL
      AND Fwd_Packet_Length_Min IS NOT NULL
      AND Fwd_Packet_Length_Mean IS NOT NULL AND NOT isinf(Fwd_Packet_Length_Mean)
      AND Fwd_Packet_Length_Std IS NOT NULL AND NOT isinf(Fwd_Packet_Length_Std)
      AND Bwd_Packet_Length_Max IS NOT NULL
      AND Bwd_Packet_Length_Min IS NOT NULL
      AND Bwd_Packet_Length_Mean IS NOT NULL AND NOT isinf(Bwd_Packet_Length_Mean)
      AND Bwd_Packet_Length_Std IS NOT NULL AND NOT isinf(Bwd_Packet_Length_Std)
      AND Flow_Bytes_s IS NOT NULL AND NOT isinf(Flow_Bytes_s)
      AND Flow_Packets_s IS NOT NULL AND NOT isinf(Flow_Packets_s)
      AND Flow_IAT_Mean IS NOT NULL AND NOT isinf(Flow_IAT_Mean)
      AND Flow_IAT_Std IS NOT NULL AND NOT isinf(Flow_IAT_Std)
      AND Flow_IAT_Max IS NOT NULL
      AND Flow_IAT_Min IS NOT NULL
      AND Fwd_IAT_Total IS NOT NULL
      AND Fwd_IAT_Mean IS NOT NULL AND NOT isinf(Fwd_IAT_Mean)
      AND Fwd_IAT_Std IS NOT NULL AND NOT isinf(Fwd_IAT_Std)
      AND Fwd_IAT_Max IS NOT NULL
      AND Fwd_IAT_Min IS NOT NULL
      AND Bwd_IAT_Total IS NOT NULL
      AND Bwd_IAT_Mean IS NOT NULL AND NOT isinf(Bwd_IAT_Mean)
      AND Bwd_IAT_Std IS NOT NULL AND NOT isinf(Bwd_IAT_Std)
      AND Bwd_IAT_Max IS NOT NULL
      AND Bwd_IAT_Min IS NOT NULL
      AND Fwd_PSH_Flags IS NOT NULL
      AND Fwd_URG_Flags IS NOT NULL
      AND Fwd_Header_Length IS NOT NULL
      AND Bwd_Header_Length IS NOT NULL
      AND Fwd_Packets_s IS NOT NULL AND NOT isinf(Fwd_Packets_s)
      AND Bwd_Packets_s IS NOT NULL AND NOT isinf(Bwd_Packets_s)
      AND Min_Packet_Length IS NOT NULL
      AND Max_Packet_Length IS NOT NULL
      AND Packet_Length_Mean IS NOT NULL AND NOT isinf(Packet_Length_Mean)
      AND Packet_Length_Std IS NOT NULL AND NOT isinf(Packet_Length_Std)
      AND Packet_Length_Variance IS NOT NULL AND NOT isinf(Packet_Length_Variance)
      AND FIN_Flag_Count IS NOT NULL
      AND SYN_Flag_Count IS NOT NULL
      AND RST_Flag_Count IS NOT NULL
      AND PSH_Flag_Count IS NOT NULL
      AND ACK_Flag_Count IS NOT NULL
      AND URG_Flag_Count IS NOT NULL
      AND CWE_Flag_Count IS NOT NULL
      AND ECE_Flag_Count IS NOT NULL
      AND Down_Up_Ratio IS NOT NULL
      AND Average_Packet_Size IS NOT NULL AND NOT isinf(Average_Packet_Size)
      AND Fwd_Header_Length_dup IS NOT NULL
      AND Init_Win_bytes_forward IS NOT NULL
      AND Init_Win_bytes_backward IS NOT NULL
      AND act_data_pkt_fwd IS NOT NULL
      AND min_seg_size_forward IS NOT NULL
      AND Active_Mean IS NOT NULL AND NOT isinf(Active_Mean)
      AND Active_Std IS NOT NULL AND NOT isinf(Active_Std)
      AND Active_Max IS NOT NULL
      AND Active_Min IS NOT NULL
      AND Idle_Mean IS NOT NULL AND NOT isinf(Idle_Mean)
      AND Idle_Std IS NOT NULL AND NOT isinf(Idle_Std)
      AND Idle_Max IS NOT NULL
      AND Idle_Min IS NOT NULL
      AND Label IS NOT NULL
      AND Flow_Duration >= 0) AS valid
    FROM parsed
), totals AS (
    SELECT _file, count(*) AS raw_rows, count(*) FILTER (WHERE NOT coalesce(valid, false)) AS dropped FROM flagged GROUP BY _file
), dist AS (
    SELECT _file, count(*) AS distinct_rows FROM (SELECT DISTINCT _file, Destination_Port, Protocol, Flow_Duration, Total_Fwd_Packets, Total_Backward_Packets, Total_Length_of_Fwd_Packets, Total_Length_of_Bwd_Packets, Fwd_Packet_Length_Max, Fwd_Packet_Length_Min, Fwd_Packet_Length_Mean, Fwd_Packet_Length_Std, Bwd_Packet_Length_Max, Bwd_Packet_Length_Min, Bwd_Packet_Length_Mean, Bwd_Packet_Length_Std, Flow_Bytes_s, Flow_Packets_s, Flow_IAT_Mean, Flow_IAT_Std, Flow_IAT_Max, Flow_IAT_Min, Fwd_IAT_Total, Fwd_IAT_Mean, Fwd_IAT_Std, Fwd_IAT_Max, Fwd_IAT_Min, Bwd_IAT_Total, Bwd_IAT_Mean, Bwd_IAT_Std, Bwd_IAT_Max, Bwd_IAT_Min, Fwd_PSH_Flags, Fwd_URG_Flags, Fwd_Header_Length, Bwd_Header_Length, Fwd_Packets_s, Bwd_Packets_s, Min_Packet_Length, Max_Packet_Length, Packet_Length_Mean, Packet_Length_Std, Packet_Length_Variance, FIN_Flag_Count, SYN_Flag_Count, RST_Flag_Count, PSH_Flag_Count, ACK_Flag_Count, URG_Flag_Count, CWE_Flag_Count, ECE_Flag_Count, Down_Up_Ratio, Average_Packet_Size, Fwd_Header_Length_dup, Init_Win_bytes_forward, Init_Win_bytes_backward, act_data_pkt_fwd, min_seg_size_forward, Active_Mean, Active_Std, Active_Max, Active_Min, Idle_Mean, Idle_Std, Idle_Max, Idle_Min, Label FROM flagged WHERE coalesce(valid, false)) GROUP BY _file
)
SELECT totals._file AS source_file, raw_rows::BIGINT AS raw_rows, dropped::BIGINT AS dropped_invalid,
       (raw_rows - dropped)::BIGINT AS kept_rows,
       (raw_rows - dropped - coalesce(distinct_rows, 0))::BIGINT AS duplicate_rows
FROM totals LEFT JOIN dist USING (_file)
