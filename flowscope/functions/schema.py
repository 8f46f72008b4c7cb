"""Column vocabularies of CIC-IDS2017-style flow-meter exports.

These lists are data contracts: they name the meter's columns and labels exactly as
the exports spell them (after header normalisation), so they are kept verbatim.
"""

from __future__ import annotations

# Lineage columns that this library's flow tables carry next to the meter's columns.
LINEAGE_COLUMNS = ["record_id", "source_file"]

# Connection identifiers; they let a model memorise hosts, so cleaning removes them.
IDENTIFIER_COLUMNS = ["Flow_ID", "Source_IP", "Source_Port", "Destination_IP", "Timestamp"]

# Columns the meter always writes as zero.
CONSTANT_COLUMNS = [
    "Bwd_PSH_Flags",
    "Bwd_URG_Flags",
    "Fwd_Avg_Bytes_Bulk",
    "Fwd_Avg_Packets_Bulk",
    "Fwd_Avg_Bulk_Rate",
    "Bwd_Avg_Bytes_Bulk",
    "Bwd_Avg_Packets_Bulk",
    "Bwd_Avg_Bulk_Rate",
]

# Columns that repeat another column's value.
DUPLICATE_COLUMNS = [
    "Subflow_Fwd_Packets",
    "Subflow_Bwd_Packets",
    "Subflow_Fwd_Bytes",
    "Subflow_Bwd_Bytes",
    "Avg_Fwd_Segment_Size",
    "Avg_Bwd_Segment_Size",
    "Fwd_Header_Length_1",
    "Fwd_Header_Length_duplicated_0",
]

# Columns a flow export must have before it can be cleaned (besides Label).
REQUIRED_COLUMNS = [
    "Flow_Duration",
    "Total_Fwd_Packets",
    "Total_Backward_Packets",
    "Total_Length_of_Fwd_Packets",
    "Total_Length_of_Bwd_Packets",
    "Flow_Bytes_s",
    "Flow_Packets_s",
]

# Measurement columns the meter writes as free text (numbers, "Infinity", "NaN" or blank).
TEXT_MEASUREMENT_COLUMNS = ["Flow_Bytes_s", "Flow_Packets_s"]

# Cell texts that mean "no value" in a raw export.
NULL_TOKENS = ["", "NA", "null", "NaN", "Infinity", "-Infinity", "inf", "-inf"]

# Label spellings accepted by validation: benign, the attack families, and the web
# attacks joined by two spaces, by space-U+0096-space or by space-U+FFFD-space.
_WEB_ATTACKS = ["Brute Force", "XSS", "Sql Injection"]
_WEB_SEPARATORS = ["  ", " \u0096 ", " \ufffd "]
ALLOWED_LABELS = [
    "BENIGN",
    "DDoS",
    "PortScan",
    "Bot",
    "Infiltration",
    "FTP-Patator",
    "SSH-Patator",
    "DoS slowloris",
    "DoS Slowhttptest",
    "DoS Hulk",
    "DoS GoldenEye",
    "Heartbleed",
] + [f"Web Attack{sep}{kind}" for kind in _WEB_ATTACKS for sep in _WEB_SEPARATORS]

# The 64 base flow features, in the order models receive them.
BASE_FEATURES = [
    "Destination_Port",
    "Protocol",
    "Flow_Duration",
    "Total_Fwd_Packets",
    "Total_Backward_Packets",
    "Total_Length_of_Fwd_Packets",
    "Total_Length_of_Bwd_Packets",
    "Fwd_Packet_Length_Max",
    "Fwd_Packet_Length_Min",
    "Fwd_Packet_Length_Mean",
    "Fwd_Packet_Length_Std",
    "Bwd_Packet_Length_Max",
    "Bwd_Packet_Length_Min",
    "Bwd_Packet_Length_Mean",
    "Bwd_Packet_Length_Std",
    "Flow_Bytes_s",
    "Flow_Packets_s",
    "Flow_IAT_Mean",
    "Flow_IAT_Std",
    "Flow_IAT_Max",
    "Flow_IAT_Min",
    "Fwd_IAT_Total",
    "Fwd_IAT_Mean",
    "Fwd_IAT_Std",
    "Fwd_IAT_Max",
    "Fwd_IAT_Min",
    "Bwd_IAT_Total",
    "Bwd_IAT_Mean",
    "Bwd_IAT_Std",
    "Bwd_IAT_Max",
    "Bwd_IAT_Min",
    "Fwd_PSH_Flags",
    "Fwd_URG_Flags",
    "Fwd_Header_Length",
    "Bwd_Header_Length",
    "Fwd_Packets_s",
    "Bwd_Packets_s",
    "Min_Packet_Length",
    "Max_Packet_Length",
    "Packet_Length_Mean",
    "Packet_Length_Std",
    "Packet_Length_Variance",
    "FIN_Flag_Count",
    "SYN_Flag_Count",
    "RST_Flag_Count",
    "PSH_Flag_Count",
    "ACK_Flag_Count",
    "URG_Flag_Count",
    "CWE_Flag_Count",
    "ECE_Flag_Count",
    "Down_Up_Ratio",
    "Average_Packet_Size",
    "Init_Win_bytes_forward",
    "Init_Win_bytes_backward",
    "act_data_pkt_fwd",
    "min_seg_size_forward",
    "Active_Mean",
    "Active_Std",
    "Active_Max",
    "Active_Min",
    "Idle_Mean",
    "Idle_Std",
    "Idle_Max",
    "Idle_Min",
]

# The seven derived features, appended after the base ones.
DERIVED_FEATURES = [
    "Fwd_to_Bwd_Packet_Ratio",
    "Fwd_to_Bwd_Byte_Ratio",
    "Avg_Fwd_Packet_Payload",
    "SYN_no_ACK_Indicator",
    "RST_Density",
    "Log_Flow_Duration",
    "Flow_Packet_Density",
]

# The 71 columns a deployed scoring model receives, in order.
MODEL_FEATURES = BASE_FEATURES + DERIVED_FEATURES

LABEL = "Label"
TARGET = "is_attack"
SPLIT = "split"
