SELECT partition_no, msg_offset, event_time, if(ahead, 'AHEAD', 'BEHIND') AS finding,
    abs(epoch_us(event_time) - epoch_us(if(
        ahead, broker_time::TIMESTAMP, max(event_time) FILTER (NOT ahead) OVER so_far
    ))) / 1e6 AS off_seconds
FROM (SELECT *, event_time > broker_time::TIMESTAMP AS ahead FROM valid_messages)
WINDOW so_far AS (PARTITION BY partition_no ORDER BY msg_offset)
QUALIFY ahead OR off_seconds > 120
