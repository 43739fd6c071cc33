with totals as (
    select city, station_id,
        count(*) filter (is_departure) as departures,
        count(*) filter (not is_departure) as arrivals,
        count(*) / sum(count(*)) over (partition by station_id) as share
    from {{trip_ends}}
    group by city, station_id
)
select city, station_id, station_name, station_city, departures, arrivals, share
from totals left join {{trip_stations}} using (station_id)
where station_city is distinct from city
