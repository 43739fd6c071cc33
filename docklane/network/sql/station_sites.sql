with recursive stations as materialized {{trip_stations}},
placed as (select * from stations where lat <> 0 or lon <> 0),
links as materialized (
    select a.station_id as here, b.station_id as there
    from placed as a join placed as b on b.lat between a.lat - 0.001 and a.lat + 0.001
    where 2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) <= 30
), reach (station_id, here) as (
    select station_id, station_id from stations
    union
    select station_id, there from reach join links using (here)
), departures as (
    select start_station_id as here, count(*) as trips from {{clean_trips}} group by all
)
select station_id, min(here) as site_key, count(*) as site_size,
    cast(coalesce(sum(trips), 0) as bigint) as site_departures
from reach left join departures using (here)
group by station_id
