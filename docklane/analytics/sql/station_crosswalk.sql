with stations as {{trip_stations}}, feed as {{stage_station_info}},
closest as (
    select s.station_id, f.station_id as feed_station_id, capacity,
        2 * 6371000 * asin(sqrt(sin(radians(f.lat - s.lat) / 2) ** 2
            + cos(radians(s.lat)) * cos(radians(f.lat)) * sin(radians(f.lon - s.lon) / 2) ** 2))
            as metres
    from stations as s join feed as f on f.lat between s.lat - 0.001 and s.lat + 0.001
    where f.station_id is not null and metres <= 50
    qualify row_number() over (
        partition by s.station_id order by metres, f.station_id, capacity desc nulls last
    ) = 1
)
select station_id, feed_station_id, capacity, round(metres, 2) as distance_m,
    coalesce(station_id in (select station_id from feed), false) as id_in_feed
from stations left join closest using (station_id)
