with balances as (
    select *, cast(seen_at as date) as activity_date,
        cast(sum(if(is_departure, -1, 1)) over (
            partition by station_id, cast(seen_at as date) order by seen_at
        ) as bigint) as balance
    from {{trip_ends}}
)
select station_id, activity_date,
    count(*) filter (is_departure) as departures,
    count(*) filter (not is_departure) as arrivals,
    arrivals - departures as net_flow,
    greatest(-min(balance), 0) as bikes_needed,
    greatest(max(balance), 0) as docks_needed,
    if(bikes_needed > 0, first(seen_at order by balance, seen_at), null) as lowest_at
from balances
group by station_id, activity_date
