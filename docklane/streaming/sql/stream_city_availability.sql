with status_messages as {{timely_messages}},
readings as (
    select distinct station_id, publish_time, num_bikes_available as bikes
    from {{stage_station_status}}
    where station_id is not null and num_bikes_available is not null
), listed as (
    select station_id, min(city) as listed_city, max(capacity) as capacity
    from {{stage_station_info}}
    group by station_id
)
select coalesce(listed_city, 'unknown') as city,
    time_bucket(interval 15 minute, publish_time) as window_start,
    count(*) as readings, count(distinct station_id) as stations,
    count(*) filter (bikes = 0) as empty_readings,
    avg(bikes / capacity) filter (capacity > 0) as avg_fill
from readings left join listed using (station_id)
group by all
