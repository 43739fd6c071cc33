with demand as (
    select city, activity_hour as weather_hour, sum(departures) as leaving,
        sum(casual_departures) as casual
    from {{trips_hourly}}
    group by all
)
select city, cast(floor(temp_c / 5) * 5 as int) as temp_band,
    case when snow_cm > 0 then 'snow' when precip_mm > 0 then 'rain' else 'dry' end as sky,
    count(*) as hours,
    cast(coalesce(sum(leaving), 0) as bigint) as departures,
    departures / count(*) as departures_per_hour,
    sum(casual) / nullif(departures, 0) as casual_share
from {{hourly_weather}} left join demand using (city, weather_hour)
where temp_c + precip_mm + snow_cm is not null and cast(weather_hour as date) in {{service_dates}}
group by city, temp_band, sky
