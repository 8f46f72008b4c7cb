-- Microseconds since the previous frame of the same capture file, in capture order.
SELECT capture_file, frame_no, ts,
       epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY capture_file ORDER BY frame_no) AS gap_us
FROM packets
