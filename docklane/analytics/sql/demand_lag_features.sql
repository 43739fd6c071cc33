with hourly as {{trips_hourly}},
all_hours as (
    select city, station_id,
        unnest(generate_series(min(activity_hour), max(activity_hour), interval 1 hour))
            as activity_hour
    from hourly
    group by city, station_id
), series as (
    select city, station_id, activity_hour, coalesce(departures, 0) as departures,
        activity_hour as weather_hour, epoch_ms(activity_hour) // 3600000 as hour_no
    from all_hours left join hourly using (city, station_id, activity_hour)
    where cast(activity_hour as date) in {{service_dates}}
)
select city, station_id, activity_hour, departures,
    max(departures) over (station range between 1 preceding and 1 preceding) as lag_1h,
    max(departures) over (station range between 24 preceding and 24 preceding) as lag_24h,
    max(departures) over (station range between 168 preceding and 168 preceding) as lag_168h,
    avg(departures) over (station range between 168 preceding and 1 preceding) as mean_prev_168h,
    temp_c, precip_mm
from series left join {{hourly_weather}} using (city, weather_hour)
window station as (partition by city, station_id order by hour_no)
