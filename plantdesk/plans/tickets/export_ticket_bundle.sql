SELECT folder, item, amount, 1::BIGINT AS file_count
FROM result_amounts
WHERE is_stored AND folder IN ('metrics', 'tickets_by_type', 'tickets_by_priority')
