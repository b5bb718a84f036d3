WITH attempts AS (
    SELECT *,
           E' \t\r\n' AS blanks,
           regexp_replace(trim(ticket_id, blanks),
               '^(\w{8})(\w{4})(\w{4})(\w{4})(\w{12})$', '\1-\2-\3-\4-\5') AS tried_id,
           upper(trim(client_id, blanks)) AS tried_client,
           lower(trim(request_type, blanks)) AS tried_type,
           lower(trim(priority, blanks)) AS tried_priority,
           regexp_extract(replace(trim(created_at, blanks), ' ', 'T'),
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                   || '(Z?|([+-])(0\d|1[0-4]):([0-5]\d))$',
               ['local', 'zone', 'sign', 'hours', 'minutes']) AS time
    FROM stored_tickets
),
-- Each new value is null unless the field was wrong and is now right.
mended AS (
    SELECT *,
           CASE WHEN NOT valid_id AND regexp_full_match(
                    tried_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
               THEN tried_id
           END AS new_id,
           CASE WHEN NOT valid_client AND regexp_full_match(tried_client, 'CLIENT_\d{4}')
               THEN tried_client
           END AS new_client,
           CASE WHEN created IS NOT NULL OR time.local LIKE '0000%' THEN NULL
                WHEN try_cast(time.local AS TIMESTAMP) IS NULL THEN NULL
                WHEN time.zone IN ('', 'Z') THEN time.local || time.zone
                ELSE replace((time.local::TIMESTAMP - to_minutes((time.sign || '1')::INT
                    * (time.hours::INT * 60 + time.minutes::INT)))::VARCHAR, ' ', 'T')
           END AS new_time,
           CASE WHEN NOT valid_type AND tried_type IN ('billing', 'technical', 'account', 'general')
               THEN tried_type
           END AS new_type,
           CASE WHEN NOT valid_priority AND tried_priority IN ('low', 'medium', 'high', 'critical')
               THEN tried_priority
           END AS new_priority
    FROM attempts
)
SELECT coalesce(new_id, ticket_id) AS ticket_id,
       coalesce(new_client, client_id) AS client_id,
       coalesce(new_time, created_at) AS created_at,
       request,
       coalesce(new_type, request_type) AS request_type,
       coalesce(new_priority, priority) AS priority,
       concat_ws(',',
           CASE WHEN new_id IS NOT NULL THEN 'ticket_id' END,
           CASE WHEN new_client IS NOT NULL THEN 'client_id' END,
           CASE WHEN new_time IS NOT NULL THEN 'created_at' END,
           CASE WHEN new_type IS NOT NULL THEN 'request_type' END,
           CASE WHEN new_priority IS NOT NULL THEN 'priority' END
       ) AS mended_fields,
       concat_ws(',',
           CASE WHEN NOT has_id THEN 'missing_ticket_id' END,
           CASE WHEN has_id AND NOT valid_id AND new_id IS NULL THEN 'invalid_ticket_id' END,
           CASE WHEN NOT valid_client AND new_client IS NULL THEN 'invalid_client_id' END,
           CASE WHEN created IS NULL AND new_time IS NULL THEN 'invalid_created_at' END,
           CASE WHEN NOT valid_request THEN 'request_too_long' END,
           CASE WHEN NOT valid_type AND new_type IS NULL THEN 'invalid_request_type' END,
           CASE WHEN NOT valid_priority AND new_priority IS NULL THEN 'invalid_priority' END
       ) AS violations
FROM mended
WHERE coalesce(new_id, new_client, new_time, new_type, new_priority) IS NOT NULL
