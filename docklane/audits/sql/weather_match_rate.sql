select demand.city, cast(date_trunc('month', activity_date) as date) as "month",
    count(*) as demand_rows,
    count(weather_hour) as matched_rows,
    count(weather_hour) / count(*) as match_rate,
    count(distinct activity_hour) filter (weather_hour is null) as missing_hours,
    cast(sum(if(weather_hour is null, departures, 0)) as bigint) as unmatched_departures
from {{trips_hourly}} as demand
left join {{hourly_weather}} as weather
    on weather.city = demand.city and weather_hour = activity_hour
group by all
