with daily as (
    select city, start_date as activity_date, count(*) as departures,
        count(distinct start_station_id) as active_stations
    from {{clean_trips}}
    group by all
), looking_back as (
    select today.*, past.departures as trips, today.activity_date - past.activity_date as days_ago
    from daily as today
    join daily as past on past.city = today.city and past.activity_date <= today.activity_date
)
select city, activity_date, departures, active_stations,
    cast(sum(trips) filter (days_ago < 7) as bigint) as departures_7d,
    cast(sum(trips) filter (days_ago < day(activity_date)) as bigint) as month_to_date,
    max(trips) filter (days_ago = 364) as departures_year_ago,
    (departures - departures_year_ago) / departures_year_ago as growth
from looking_back
group by city, activity_date, departures, active_stations
