select ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
    end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
    city, trip_duration_sec, start_date, landed_at
from {{trip_versions}}
where in_scope
qualify row_number() over (partition by ride_id order by landed_at desc, preference) = 1
