select city, station_id,
    date_trunc('hour', seen_at) as activity_hour,
    cast(seen_at as date) as activity_date,
    count(*) filter (is_departure) as departures,
    count(*) filter (not is_departure) as arrivals,
    round(sum(round(trip_duration_min * 100)) / count(trip_duration_min)) / 100
        as avg_departure_duration_min,
    count(*) filter (is_member) as member_departures,
    count(*) filter (not is_member) as casual_departures
from {{trip_ends}}
group by all
