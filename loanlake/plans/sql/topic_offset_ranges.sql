SELECT topic, msg_partition, min(msg_offset) AS earliest_offset, max(msg_offset) AS latest_offset,
  count(*) AS messages_count,
  max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
  min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM loan_event_messages GROUP BY topic, msg_partition
