with trips as {{clean_trips}},
events as (
    select city, unnest([started_at, ended_at, date_trunc('day', ended_at)]) as instant,
        unnest([1, -1, 0]) as step
    from trips
), counted as (
    select city, instant,
        cast(sum(step) over (partition by city order by instant) as bigint) as under_way
    from events
), peaks as (
    select city, cast(instant as date) as activity_date, max(under_way) as peak_trips,
        first(instant order by under_way desc, instant) as peak_at
    from counted
    group by all
)
select peaks.*, count(*) as trips_under_way
from peaks join trips
    on trips.city = peaks.city and start_date <= activity_date and ended_at > activity_date
group by all
