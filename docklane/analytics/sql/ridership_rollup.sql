with labelled as (
    select *, strftime(start_date, '%Y-%m') as "month",
        case is_member when true then 'member' when false then 'casual' else 'unknown' end as rider,
        coalesce(rideable_type, 'unknown') as bike
    from {{stage_trips}}
)
select cast(4 - bit_count(grouping(city, "month", rider, bike)) as int) as depth,
    city, "month", rider, bike, count(*) as trips, count(*) filter (is_weekend) as weekend_trips,
    count(distinct start_station_id) as start_stations,
    avg(trip_duration_sec) / 60 as avg_duration_min
from labelled
group by rollup (city, "month", rider, bike)
having count(*) > 0
