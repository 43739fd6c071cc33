select city, cast(date_trunc('month', start_date) as date) as "month",
    case is_member when true then 'member' when false then 'casual' else 'unknown' end as rider,
    count(*) as trips,
    list_sort(list(trip_duration_sec))[(count(*) * 50 + 99) // 100] as p50_sec,
    list_sort(list(trip_duration_sec))[(count(*) * 90 + 99) // 100] as p90_sec,
    list_sort(list(trip_duration_sec))[(count(*) * 99 + 99) // 100] as p99_sec
from {{stage_trips}}
group by city, "month", rider
