with candidates as (
    select *, date_trunc('hour', publish_time) + to_hours(unnest([0, 1])) as snapshot_at
    from {{station_readings}}
), latest as (
    select * from candidates
    where snapshot_at between publish_time and publish_time + interval 15 minute
    qualify publish_time = max(publish_time) over (partition by station_id, snapshot_at)
), cities as (
    select station_id, min(city) as listed_city from {{stage_station_info}} group by station_id
)
select coalesce(listed_city, 'unknown') as city, snapshot_at, count(*) as stations,
    count(*) filter (is_renting = 0) as not_renting,
    cast(coalesce(sum(num_bikes_available), 0) as bigint) as bikes,
    cast(coalesce(sum(num_ebikes_available), 0) as bigint) as ebikes,
    cast(coalesce(sum(num_bikes_disabled), 0) as bigint) as disabled_bikes,
    cast(coalesce(sum(num_docks_available), 0) as bigint) as free_docks
from latest left join cities using (station_id)
group by all
