WITH spans AS (
    SELECT *, epoch_us(measured_at) AS held,
           lead(epoch_us(measured_at)) OVER in_time AS next, lead(value) OVER in_time AS next_value
    FROM series_points
    WINDOW in_time AS (PARTITION BY sensor_id, metric ORDER BY measured_at)
), hours AS (
    SELECT *, (held // 3600000000 + unnest(range(26))) * 3600000000 AS grid FROM spans
)
SELECT sensor_id, metric, make_timestamp(grid) AS grid_time,
       measured_at AS held_at,
       value AS held_value,
       value::DOUBLE + coalesce(
           (next_value::DECIMAL(19, 2) - value)::DOUBLE * (grid - held) / (next - held), 0
       ) AS interpolated_value
FROM hours
WHERE grid = held OR (held < grid AND grid < next AND next - held <= 86400000000)
