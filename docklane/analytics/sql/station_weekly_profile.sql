with dates as (
    select *, count(*) over (partition by dayofweek(activity_date)) as service_days
    from {{service_dates}}
)
select city, station_id, day_of_week, hour_of_day, service_days,
    sum(departures) / service_days as avg_departures,
    sum(arrivals) / service_days as avg_arrivals,
    max(departures) as max_departures
from {{mart_station_hourly}} join dates using (activity_date)
group by city, station_id, day_of_week, hour_of_day, service_days
