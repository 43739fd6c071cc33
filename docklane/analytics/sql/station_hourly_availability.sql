with held as (
    select *, least(publish_time + interval 15 minute,
        lead(publish_time) over (partition by station_id order by publish_time)) as held_until
    from {{station_readings}}
), by_hour as (
    select *, date_trunc('hour', publish_time) + to_hours(unnest([0, 1])) as status_hour from held
), spans as (
    select *, epoch_us(least(held_until, status_hour + interval 1 hour))
        - epoch_us(greatest(publish_time, status_hour)) as span
    from by_hour
)
select station_id, status_hour,
    sum(span) / 1e6 as covered_sec,
    sum(if(num_bikes_available = 0, span, 0)) / 1e6 as empty_sec,
    sum(if(num_docks_available = 0, span, 0)) / 1e6 as full_sec,
    sum(num_bikes_available * span) / sum(span) filter (num_bikes_available is not null)
        as avg_bikes
from spans
where span > 0
group by all
