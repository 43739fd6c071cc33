select city, station_id, station_name, lat, lon, trips_hourly.* exclude (city, station_id),
    cast(hour(activity_hour) as int) as hour_of_day,
    cast(dayofweek(activity_hour) + 1 as int) as day_of_week,
    day_of_week in (1, 7) as is_weekend
from {{trips_hourly}} as trips_hourly left join {{trip_stations}} using (station_id)
