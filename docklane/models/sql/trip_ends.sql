-- Each trip's departure and its arrival.
select city, true as is_departure, start_station_id as station_id,
    start_station_name as station_name, start_lat as lat, start_lng as lon, started_at as seen_at,
    trip_duration_min, is_member
from {{stage_trips}}
union all
select city, false, end_station_id, end_station_name, end_lat, end_lng, ended_at, null, null
from {{stage_trips}}
