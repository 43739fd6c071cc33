select cast(date_trunc('month', start_date) as date) as "month", start_station_id, end_station_id,
    count(*) as trips, count(*) filter (is_member) as member_trips,
    quantile_disc(trip_duration_sec, 0.5) as median_duration_sec,
    cast(round(2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))
        as bigint) as distance_m
from {{stage_trips}}
left join {{trip_stations}} as a on a.station_id = start_station_id
left join {{trip_stations}} as b on b.station_id = end_station_id
group by all
