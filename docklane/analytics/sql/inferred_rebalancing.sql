with steps as (
    select station_id, lag(publish_time) over station as from_time, publish_time as to_time,
        num_bikes_available - lag(num_bikes_available) over station as bike_change
    from {{station_readings}}
    where num_bikes_available is not null
        and station_id in (select feed_station_id from {{station_crosswalk}})
    window station as (partition by station_id order by publish_time)
    qualify to_time <= from_time + interval 15 minute
)
select station_id as feed_station_id, from_time, to_time, bike_change,
    count(*) filter (is_departure) as departures,
    count(*) filter (not is_departure) as arrivals,
    bike_change + departures - arrivals as unexplained
from steps left join {{linked_trip_ends}} as ends
    on ends.feed_station_id = station_id and seen_utc > from_time and seen_utc <= to_time
group by station_id, from_time, to_time, bike_change
having abs(unexplained) >= 5
