SELECT msg_partition, msg_offset, msg_timestamp,
       make_timestamp(epoch_us(msg_timestamp))::DATE AS archive_date,
       octet_length(msg_value) AS payload_bytes,
       sha256(msg_value) AS payload_sha256
FROM sensor_messages
