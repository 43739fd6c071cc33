with lists as (
    select *, json_extract(if(json_valid(payload), payload, null), '$.hourly') as hourly
    from weather_payloads
), entries as (
    select fetch_id, city, latitude, longitude, fetched_at,
        unnest(range(cast(json_array_length(hourly, '$.time') as bigint))) as item_no,
        unnest(json_extract_string(hourly, '$.time[*]')) as "time",
        unnest(json_extract(hourly, '$.temperature_2m[*]')) as temperature_2m,
        unnest(json_extract(hourly, '$.relative_humidity_2m[*]')) as relative_humidity_2m,
        unnest(json_extract(hourly, '$.precipitation[*]')) as precipitation,
        unnest(json_extract(hourly, '$.wind_speed_10m[*]')) as wind_speed_10m,
        unnest(json_extract(hourly, '$.snowfall[*]')) as snowfall
    from lists
)
select fetch_id, cast(item_no as int) as item_no, city, latitude, longitude, "time",
    try_cast(cast(columns('_\d+m$|precipitation|snowfall') as varchar) as double),
    fetched_at as ingest_ts
from entries
where item_no is not null
