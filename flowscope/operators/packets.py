"""Packets to flows: gaps between consecutive frames and the 64 base flow features.

A flow is every frame sharing a flow key (by default one capture file), in capture
order. Each frame's gap to the previous one is found per range of frame numbers, and
the features are one grouped aggregation with map-side partial aggregation, so a
capture that holds most frames is still spread over many tasks.

Every frame counts as forward traffic: backward, bulk, active and idle features are
constant, as in the live path these features feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions.ranking import previous_value
from flowscope.functions.schema import BASE_FEATURES

# TCP flag bits of the frame's flags byte.
TCP_FLAGS = {"FIN": 1, "SYN": 2, "RST": 4, "PSH": 8, "ACK": 16, "URG": 32}
# Constants of the live path's feature layout.
INIT_WINDOW = 65535.0
HEADER_BYTES_PER_PACKET = 32.0
DEFAULT_PORT = 80.0
DEFAULT_PROTOCOL = 6.0
# Duration and gap given to a one-frame flow: the live path assumes 100 us, capture files 0.
LIVE_SINGLE_PACKET_US = 100.0
FILE_SINGLE_PACKET_US = 0.0


def distinct_frames(packets: DataFrame, key: str = "capture_file", seq: str = "frame_no") -> DataFrame:
    """One row per frame: a frame stored more than once has the same key and number."""
    return packets.dropDuplicates([key, seq])


def packet_gaps(packets: DataFrame, key: str = "capture_file", seq: str = "frame_no", ts: str = "ts") -> DataFrame:
    """Add ``gap_us``: this frame's time minus the previous frame's, in capture order.

    The previous frame is found per range of frame numbers, so a capture holding most
    frames is not sorted in one task.
    """
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    with_prev = previous_value(packets, [key], seq, micros, "_prev_us")
    return with_prev.withColumn("gap_us", micros - F.col("_prev_us")).drop("_prev_us")


def _flag_count(bit: int) -> Column:
    flags = F.col("tcp_flags")
    return F.sum(F.when(flags.isNotNull() & (F.col("tcp_flags").bitwiseAND(F.lit(bit)) != 0), 1.0).otherwise(0.0))


def flow_features(
    packets: DataFrame,
    key: str = "capture_file",
    seq: str = "frame_no",
    ts: str = "ts",
    single_packet_us: float = FILE_SINGLE_PACKET_US,
) -> DataFrame:
    """The 64 base flow features per flow key, as doubles, in model order.

    Inputs per frame: ``seq`` (capture order), ``ts``, ``length`` (captured bytes),
    ``protocol``, ``dst_port`` and ``tcp_flags`` (null where the frame lacks them).
    Columns: ``key``, then the 64 features.
    """
    gaps = packet_gaps(packets, key, seq, ts)
    first = F.struct(F.col(seq), F.col("protocol"), F.col("dst_port"), F.col(ts))
    length = F.col("length").cast("double")
    gap = F.col("gap_us").cast("double")
    agg = gaps.groupBy(key).agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        F.sum(length).alias("_bytes"),
        F.max(length).alias("_len_max"),
        F.min(length).alias("_len_min"),
        F.avg(length).alias("_len_mean"),
        F.stddev_pop(length).alias("_len_std"),
        F.var_pop(length).alias("_len_var"),
        F.min(first).alias("_first"),
        F.max_by(F.unix_micros(F.col(ts).cast("timestamp")), F.col(seq)).alias("_last_us"),
        F.avg(gap).alias("_gap_mean"),
        F.stddev_pop(gap).alias("_gap_std"),
        F.max(gap).alias("_gap_max"),
        F.min(gap).alias("_gap_min"),
        *[_flag_count(bit).alias(f"_{name}") for name, bit in TCP_FLAGS.items()],
    )
    flat = agg.withColumns(
        {
            "_first_us": F.unix_micros(F.col("_first").getField(ts).cast("timestamp")),
            "_first_port": F.col("_first").getField("dst_port"),
            "_first_protocol": F.col("_first").getField("protocol"),
        }
    )
    return features_from_totals(flat, [key], single_packet_us)


def features_from_totals(totals: DataFrame, keys: list[str], single_packet_us: float = FILE_SINGLE_PACKET_US) -> DataFrame:
    """The 64 base flow features from one row of running totals per flow.

    ``totals`` carries ``_n`` frames, ``_bytes``, length ``_len_max/_len_min/_len_mean/
    _len_std/_len_var``, ``_first_us``/``_last_us`` (first and last frame in capture order),
    ``_first_port``/``_first_protocol`` (of the first frame), gap ``_gap_mean/_gap_std/
    _gap_max/_gap_min`` and one count per TCP flag (``_FIN`` ... ``_URG``). The batch and
    the streaming flow builders both end here.
    """
    agg = totals
    n = F.col("_n")
    multi = n > 1
    first_us = F.col("_first_us")
    duration = F.when(multi, (F.col("_last_us") - first_us).cast("double")).otherwise(F.lit(single_packet_us))
    gap_mean = F.when(multi, F.col("_gap_mean")).otherwise(duration)
    gap_std = F.when(multi, F.col("_gap_std")).otherwise(F.lit(0.0))
    gap_max = F.when(multi, F.col("_gap_max")).otherwise(duration)
    gap_min = F.when(multi, F.col("_gap_min")).otherwise(duration)
    seconds = duration / F.lit(1e6) + F.lit(1e-5)
    bytes_s = F.col("_bytes") / seconds
    packets_s = n / seconds
    zero = F.lit(0.0)
    port = F.coalesce(F.col("_first_port").cast("double"), F.lit(DEFAULT_PORT))
    proto = F.coalesce(F.col("_first_protocol").cast("double"), F.lit(DEFAULT_PROTOCOL))
    values: dict[str, Column] = {
        "Destination_Port": port,
        "Protocol": proto,
        "Flow_Duration": duration,
        "Total_Fwd_Packets": n,
        "Total_Backward_Packets": zero,
        "Total_Length_of_Fwd_Packets": F.col("_bytes"),
        "Total_Length_of_Bwd_Packets": zero,
        "Fwd_Packet_Length_Max": F.col("_len_max"),
        "Fwd_Packet_Length_Min": F.col("_len_min"),
        "Fwd_Packet_Length_Mean": F.col("_len_mean"),
        "Fwd_Packet_Length_Std": F.col("_len_std"),
        "Flow_Bytes_s": bytes_s,
        "Flow_Packets_s": packets_s,
        "Flow_IAT_Mean": gap_mean,
        "Flow_IAT_Std": gap_std,
        "Flow_IAT_Max": gap_max,
        "Flow_IAT_Min": gap_min,
        "Fwd_IAT_Total": duration,
        "Fwd_IAT_Mean": gap_mean,
        "Fwd_IAT_Std": gap_std,
        "Fwd_IAT_Max": gap_max,
        "Fwd_IAT_Min": gap_min,
        "Fwd_PSH_Flags": F.col("_PSH"),
        "Fwd_URG_Flags": F.col("_URG"),
        "Fwd_Header_Length": n * F.lit(HEADER_BYTES_PER_PACKET),
        "Fwd_Packets_s": packets_s,
        "Min_Packet_Length": F.col("_len_min"),
        "Max_Packet_Length": F.col("_len_max"),
        "Packet_Length_Mean": F.col("_len_mean"),
        "Packet_Length_Std": F.col("_len_std"),
        "Packet_Length_Variance": F.col("_len_var"),
        "FIN_Flag_Count": F.col("_FIN"),
        "SYN_Flag_Count": F.col("_SYN"),
        "RST_Flag_Count": F.col("_RST"),
        "PSH_Flag_Count": F.col("_PSH"),
        "ACK_Flag_Count": F.col("_ACK"),
        "URG_Flag_Count": F.col("_URG"),
        "Average_Packet_Size": F.col("_len_mean"),
        "Init_Win_bytes_forward": F.lit(INIT_WINDOW),
        "act_data_pkt_fwd": n,
        "min_seg_size_forward": F.lit(HEADER_BYTES_PER_PACKET),
    }
    return agg.select(*keys, *[values.get(c, zero).cast("double").alias(c) for c in BASE_FEATURES])
