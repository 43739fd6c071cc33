with recursive trips as {{clean_trips}},
favourites as (
    select start_station_id as station_id, end_station_id as top_destination
    from trips
    where start_station_id <> end_station_id
    group by start_station_id, end_station_id
    qualify row_number() over (
        partition by start_station_id order by count(*) desc, end_station_id
    ) = 1
), links as materialized (
    select unnest([station_id, top_destination]) as here,
        unnest([top_destination, station_id]) as there
    from favourites
), reach (station_id, here) as (
    select id, id from (select distinct unnest([start_station_id, end_station_id]) as id from trips)
    union
    select station_id, there from reach join links using (here)
)
select station_id, top_destination, min(here) as region_key, count(*) as region_size
from reach left join favourites using (station_id)
group by all
