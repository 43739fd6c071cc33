-- Each reading with a count of 0, and the next reading in which that count is not 0.
with counts as (
    select station_id, publish_time, is_renting, unnest(['empty', 'full']) as kind,
        unnest([num_bikes_available, num_docks_available]) as available
    from {{station_readings}}
)
select *, min(if(available <> 0, publish_time, null)) over (
    partition by station_id, kind order by publish_time desc
) as ended_at
from counts
qualify available = 0
