select *,
    round(trip_duration_sec / 60, 2) as trip_duration_min,
    date_trunc('hour', started_at) as start_hour,
    cast(dayofweek(started_at) + 1 as int) as day_of_week,
    day_of_week in (1, 7) as is_weekend,
    member_casual = 'member' as is_member
from {{clean_trips}}
