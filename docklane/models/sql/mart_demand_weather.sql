select mart.* exclude (departures, arrivals, avg_departure_duration_min, member_departures,
        casual_departures),
    columns('departure|arrival'),
    weather.* exclude (city, weather_hour, ingest_ts)
from {{mart_station_hourly}} as mart
left join {{hourly_weather}} as weather on weather.city = mart.city and weather_hour = activity_hour
