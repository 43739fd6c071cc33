with expected as (
    select cast(seen_at as date) as activity_date, count(*) filter (is_departure) as trips_started,
        count(*) filter (not is_departure) as trips_ended
    from {{trip_ends}}
    group by all
), booked as (
    select activity_date, cast(sum(departures) as bigint) as departures,
        cast(sum(arrivals) as bigint) as arrivals
    from {{refresh_marts}}
    group by all
), days as (
    select activity_date, coalesce(columns('^(trips_|departures|arrivals)'), 0)
    from expected full join booked using (activity_date)
)
select unnest(['trips_hourly', 'mart_station_hourly', 'mart_demand_weather']) as relation, *,
    departures = trips_started and arrivals = trips_ended as agrees
from days
