with measures as (
    select fetch_id, city,
        json_extract(if(json_valid(payload), payload, null), '$.hourly') as hourly,
        unnest(['temperature_2m', 'relative_humidity_2m', 'precipitation', 'wind_speed_10m',
                'snowfall']) as measure
    from weather_payloads
)
select fetch_id, measure, city,
    case when json_type(hourly, '$.time') = 'ARRAY'
        then cast(json_array_length(hourly, '$.time') as int) end as time_count,
    case when json_type(hourly, '$.' || measure) = 'ARRAY'
        then cast(json_array_length(hourly, '$.' || measure) as int) end as value_count,
    case
        when time_count is null then 'unusable'
        when value_count is null then 'absent'
        when value_count = 0 then 'empty'
        when value_count < time_count then 'short'
        when value_count > time_count then 'long'
        else 'ok'
    end as verdict
from measures
