with local_weather as (
    select * exclude (ingest_ts) rename (weather_hour as weather_hour_utc),
        timezone('America/New_York', timezone('UTC', weather_hour)) as activity_hour
    from {{hourly_weather}}
    qualify weather_hour = min(weather_hour) over (partition by city, activity_hour)
)
select city, station_id, activity_hour, departures, arrivals,
    local_weather.* exclude (city, activity_hour)
from {{trips_hourly}} left join local_weather using (city, activity_hour)
