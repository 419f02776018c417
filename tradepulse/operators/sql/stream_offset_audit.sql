-- Offset range, message count, missing offsets and send-time range per topic partition.
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       timezone('UTC', min("timestamp")) AS first_sent_at, timezone('UTC', max("timestamp")) AS last_sent_at
FROM topic_messages GROUP BY topic, "partition"
