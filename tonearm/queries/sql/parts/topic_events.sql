-- The decoded messages that have a user, with the event's timestamp, date and timeliness.
SELECT
    *,
    CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
        THEN make_timestamp(ts // 1000 * 1000000) END AS ts_ts,
    ts_ts::DATE AS event_date,
    abs(epoch_us(arrived_at) - ts::HUGEINT * 1000) <= 86400000000 AS timely
FROM ${decoded_messages}
WHERE userId IS NOT NULL
