-- Records over an hour older than the newest earlier record of their topic partition.
WITH r AS (
  SELECT topic, "partition", "offset", timestamp,
         max(epoch_ms(timestamp)) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM topic_records)
SELECT topic, "partition", "offset", timestamp, prior_max - epoch_ms(timestamp) AS lag_ms_behind
FROM r WHERE prior_max - epoch_ms(timestamp) > 3600000
