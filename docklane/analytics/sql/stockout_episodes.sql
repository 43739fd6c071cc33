select station_id, kind, min(publish_time) as started_at, ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 as duration_sec, count(*) as readings
from {{zero_readings}}
group by station_id, kind, ended_at
