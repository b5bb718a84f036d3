-- Terms that the statements beside the queries build on. The dialect is DuckDB's.
WITH
-- Each ticket message with its payload as text, which is null unless it is a JSON object.
ticket_payloads AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS payload
    FROM (SELECT *, try(decode(msg_value)) AS text FROM ticket_messages)
),
decoded_messages AS (
    SELECT msg_partition, msg_offset, msg_timestamp, payload,
           make_timestamp(epoch_us(msg_timestamp))::DATE AS message_date,
           payload ->> '$.ticket_id' AS ticket_id,
           payload ->> '$.client_id' AS client_id,
           payload ->> '$.created_at' AS created_at,
           payload ->> '$.request' AS request,
           payload ->> '$.request_type' AS request_type,
           payload ->> '$.priority' AS priority
    FROM ticket_payloads
),
-- Stored and sent tickets, with all that can be told from a single row.
judged_tickets AS NOT MATERIALIZED (
    SELECT *,
           CASE request_type
               WHEN 'billing' THEN 'Billing Team'
               WHEN 'technical' THEN 'Technical Support'
               WHEN 'account' THEN 'Account Management'
               ELSE 'General Support'
           END AS assigned_team,
           CASE WHEN regexp_full_match(
                    created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
                AND created_at NOT LIKE '0000%'
               THEN try_cast(rtrim(created_at, 'Z') AS TIMESTAMP)
           END AS created,
           coalesce(ticket_id <> '', false) AS has_id,
           coalesce(regexp_full_match(
               ticket_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'), false) AS valid_id,
           coalesce(regexp_full_match(client_id, 'CLIENT_\d{4}'), false) AS valid_client,
           coalesce(length(request) <= 500, true) AS valid_request,
           coalesce(request_type IN ('billing', 'technical', 'account', 'general'), false)
               AS valid_type,
           coalesce(priority IN ('low', 'medium', 'high', 'critical'), false) AS valid_priority,
           coalesce(priority IN ('high', 'critical'), false) AS is_urgent
    FROM (
        SELECT *, true AS is_stored FROM ticket_records
        UNION ALL BY NAME
        SELECT *, false AS is_stored FROM decoded_messages
    )
),
stored_tickets AS (SELECT * FROM judged_tickets WHERE is_stored),
sent_tickets AS (SELECT * FROM judged_tickets WHERE NOT is_stored),
-- The three reports and the team counts of the two ticket lists, for either source.
result_amounts AS (
    SELECT is_stored, 'metrics' AS folder, item, amount
    FROM (
        SELECT source.is_stored,
               count(t.is_stored) AS total_tickets,
               count(*) FILTER (request_type = 'billing') AS billing_count,
               count(*) FILTER (request_type = 'technical') AS technical_count,
               count(*) FILTER (request_type = 'account') AS account_count,
               count(*) FILTER (request_type = 'general') AS general_count,
               count(*) FILTER (priority = 'critical') AS critical_priority_count,
               count(DISTINCT client_id) AS unique_clients
        FROM (VALUES (true), (false)) source(is_stored)
        LEFT JOIN judged_tickets t ON t.is_stored = source.is_stored
        GROUP BY source.is_stored
    ) UNPIVOT (amount FOR item IN (COLUMNS(* EXCLUDE is_stored)))
    UNION ALL
    SELECT is_stored, 'tickets_by_type', request_type, count(*) FROM judged_tickets GROUP BY ALL
    UNION ALL
    SELECT is_stored, 'tickets_by_priority', priority, count(*) FROM judged_tickets GROUP BY ALL
    UNION ALL
    SELECT is_stored, 'tickets_with_assignment', assigned_team, count(*)
    FROM judged_tickets GROUP BY ALL
    UNION ALL
    SELECT is_stored, 'high_priority_tickets', assigned_team, count(*)
    FROM judged_tickets WHERE is_urgent GROUP BY ALL
),
latest_commits AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, msg_partition ORDER BY committed_at DESC, next_offset DESC) = 1
),
decoded_measurements AS (
    SELECT make_timestamp(epoch_us(msg_timestamp))::DATE AS message_date, msg_timestamp, payload,
           CASE WHEN json_type(payload, '$.metric') = 'VARCHAR'
               THEN payload ->> '$.metric'
           END AS metric,
           CASE WHEN regexp_full_match(payload ->> '$.ts',
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
               THEN try_cast(rtrim(payload ->> '$.ts', 'Z') AS TIMESTAMP)
           END AS measured,
           CASE WHEN json_type(payload, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN try_cast(payload ->> '$.value' AS DECIMAL(18, 2))
           END AS reading_value
    FROM (
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS payload
        FROM (SELECT *, try(decode(msg_value)) AS text FROM sensor_messages)
    )
),
iot_fact AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, measured) AS window_start,
           window_start + INTERVAL 5 MINUTES AS window_end,
           metric,
           count(*) AS reading_count,
           sum(reading_value)::DECIMAL(28, 2) AS value_sum,
           sum(reading_value)::DOUBLE / count(*) AS value_avg,
           max(measured) AS data_is_fresh_as_of
    FROM decoded_measurements
    WHERE metric IS NOT NULL AND measured IS NOT NULL AND reading_value IS NOT NULL
    GROUP BY window_start, metric
),
measurements AS (
    SELECT *, make_timestamp(epoch_us(measured_at)) AS measured, measured::DATE AS reading_date
    FROM sensor_readings
    WHERE metric IS NOT NULL AND measured_at IS NOT NULL AND reading_value IS NOT NULL
),
distinct_readings AS (
    SELECT DISTINCT * EXCLUDE received_at FROM measurements WHERE sensor_id IS NOT NULL
),
series_points AS (
    SELECT sensor_id, metric, measured_at, max(reading_value) AS value
    FROM measurements
    WHERE sensor_id IS NOT NULL
    GROUP BY ALL
),
order_versions AS (
    SELECT *, false AS from_delta, false AS is_deleted FROM erp_orders
    UNION ALL BY NAME
    SELECT *, true AS from_delta, change_type = 'D' AS is_deleted FROM erp_order_deltas
),
latest_orders AS (
    SELECT * FROM order_versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_version DESC, from_delta DESC) = 1
),
current_orders AS (SELECT * FROM latest_orders WHERE NOT is_deleted),
priced_lines AS (
    SELECT *,
           coalesce(quantity, 0) AS units,
           (units::DECIMAL(20, 0) * coalesce(unit_price, 0) * (1 - coalesce(discount, 0)))
               ::DECIMAL(38, 4) AS revenue
    FROM erp_order_lines
),
initial_fact AS (
    SELECT order_date AS sale_date, region, nation, segment,
           count(DISTINCT order_id) AS order_count,
           sum(units)::BIGINT AS quantity,
           sum(revenue) AS revenue
    FROM erp_orders JOIN priced_lines USING (order_id) LEFT JOIN crm_accounts USING (client_id)
    GROUP BY ALL
),
current_fact AS (
    SELECT order_date AS sale_date, region, nation, segment,
           count(DISTINCT order_id) AS order_count,
           sum(units)::BIGINT AS quantity,
           sum(revenue) AS revenue
    FROM current_orders JOIN priced_lines USING (order_id) LEFT JOIN crm_accounts USING (client_id)
    GROUP BY ALL
)
