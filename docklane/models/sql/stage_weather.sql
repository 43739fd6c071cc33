select city, latitude, longitude,
    case when regexp_full_match("time", '\d{4}-\d\d-\d\dT\d\d:\d\d')
        then date_trunc('hour', try_strptime("time", '%Y-%m-%dT%H:%M')) end as weather_hour,
    temperature_2m as temp_c, relative_humidity_2m as humidity_pct, precipitation as precip_mm,
    wind_speed_10m as wind_kmh, snowfall as snow_cm, ingest_ts
from raw_weather
