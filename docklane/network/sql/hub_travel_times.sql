-- Step n holds the cheapest chain of exactly n legs to each station. No cheapest chain visits a
-- station twice, so there are at most as many steps as stations.
with recursive trips as {{clean_trips}},
stations as (select distinct unnest([start_station_id, end_station_id]) as station_id from trips),
hub as (
    select start_station_id as hub_id from trips group by all order by count(*) desc, hub_id limit 1
), routes as materialized (
    select start_station_id, end_station_id, quantile_disc(trip_duration_sec, 0.5) as cost
    from trips
    where start_station_id <> end_station_id
    group by all
    having count(*) >= 3
), chains (station_id, travel_sec, legs) as (
    select hub_id, cast(0 as bigint), 0 from hub
    union all
    select end_station_id, min(travel_sec + cost), legs + 1
    from chains join routes on station_id = start_station_id
    where legs < (select count(*) from stations)
    group by end_station_id, legs
)
select station_id, (select hub_id from hub) as hub_id, travel_sec, legs
from stations left join chains using (station_id)
qualify row_number() over (partition by station_id order by travel_sec, legs) = 1
