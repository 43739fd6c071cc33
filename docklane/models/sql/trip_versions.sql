-- The valid records, numbered per ride from the preferred version on.
select *, row_number() over (
    partition by ride_id
    order by started_at, ended_at, rideable_type nulls first, start_station_name nulls first,
        start_station_id, end_station_name nulls first, end_station_id, start_lat, start_lng,
        end_lat nulls first, end_lng nulls first, member_casual nulls first, city,
        landed_at, source_path
) as preference
from {{typed_trips}}
where fault is null
