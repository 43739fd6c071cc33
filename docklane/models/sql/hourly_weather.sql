-- The row that stands for each city and hour.
select * exclude (latitude, longitude)
from {{stage_weather}}
where weather_hour is not null
qualify row_number() over (
    partition by city, weather_hour
    order by ingest_ts desc, temp_c desc nulls last, humidity_pct desc nulls last,
        precip_mm desc nulls last, wind_kmh desc nulls last, snow_cm desc nulls last
) = 1
