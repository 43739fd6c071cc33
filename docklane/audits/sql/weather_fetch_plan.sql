with places (city, latitude, longitude) as (
    values ('nyc', 40.7128::double, -74.0060::double), ('jc', 40.7178, -74.0431)
), expected as (
    select *,
        unnest(range(timestamp '2024-06-01', timestamp '2026-06-01', interval 1 hour))
            as weather_hour
    from places
), complete as (
    select * from {{upsert_weather_revisions}}
    where temp_c + humidity_pct + precip_mm + wind_kmh + snow_cm is not null
), gaps as (
    select city, latitude, longitude, cast(weather_hour as date) as day, count(*) as hours,
        day - cast(row_number() over (partition by city order by day) as int) as streak
    from expected anti join complete using (city, weather_hour)
    group by city, latitude, longitude, day
)
select city, latitude, longitude, min(day) as start_date, max(day) as end_date,
    cast(sum(hours) as bigint) as missing_hours
from gaps
group by city, latitude, longitude, streak
