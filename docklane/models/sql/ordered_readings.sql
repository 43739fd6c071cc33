-- The tracked fields of every message that names a station, numbered in the station's order.
select station_id, publish_time, columns('^num_'), is_renting, is_returning,
    row_number() over (
        partition by station_id
        order by publish_time, num_bikes_available nulls first, num_ebikes_available nulls first,
            num_docks_available nulls first, num_bikes_disabled nulls first,
            num_docks_disabled nulls first, is_renting nulls first, is_returning nulls first
    ) as place
from {{stage_station_status}}
where station_id is not null
