with before as (
    select city, station_id, activity_hour, activity_date, departures as old_departures,
        cast([*columns('departure|arrival')] as varchar) as old_row
    from {{earlier_demand}}
), after as (
    select city, station_id, activity_hour, activity_date, departures as new_departures,
        cast([*columns('departure|arrival')] as varchar) as new_row
    from {{trips_hourly}}
)
select activity_date,
    count(*) filter (old_row is null) as rows_added,
    count(*) filter (new_row is null) as rows_removed,
    count(*) filter (old_row <> new_row) as rows_changed,
    cast(coalesce(sum(old_departures), 0) as bigint) as old_departures,
    cast(coalesce(sum(new_departures), 0) as bigint) as new_departures
from before full join after using (city, station_id, activity_hour, activity_date)
group by activity_date
having rows_added + rows_removed + rows_changed > 0
