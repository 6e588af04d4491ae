SELECT topic, msg_partition, msg_offset, msg_value, broker_ts
FROM loan_event_messages WHERE topic = 'loan-applications'
