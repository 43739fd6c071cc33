with status_messages as {{timely_messages}}
select station_id, publish_time as last_seen,
    lead(publish_time) over (partition by station_id order by publish_time) as resumed_at,
    (epoch_us(resumed_at) - epoch_us(last_seen)) // 1000000 as silent_sec
from {{station_readings}}
qualify coalesce(resumed_at, max(publish_time) over ()) > last_seen + interval 15 minute
