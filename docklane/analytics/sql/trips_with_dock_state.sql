select ride_id, rideable_type, feed_station_id, seen_utc as started_utc, publish_time,
    num_bikes_available, num_ebikes_available, is_renting
from {{linked_trip_ends}}
asof join {{station_readings}} on station_id = feed_station_id and seen_utc >= publish_time
where is_departure and seen_utc <= publish_time + interval 15 minute
