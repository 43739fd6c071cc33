with keyed (relation, key_text, key_time, version) as (
    select 'raw_trips', ride_id, cast(null as timestamp), to_json(compared)
    from (select * exclude (source_path, landed_at) from raw_trips) as compared
    union all
    select 'stage_station_info', station_id, null, to_json(compared)
    from (select * exclude (ingest_ts) from {{stage_station_info}}) as compared
    union all
    select 'stage_weather', city, weather_hour, to_json(compared)
    from (select * exclude (ingest_ts) from {{stage_weather}}) as compared
    where weather_hour is not null
    union all
    select 'stage_station_status', station_id, publish_time, to_json(compared)
    from {{stage_station_status}} as compared
)
select relation, key_text, key_time, count(*) as row_count, count(distinct version) as versions
from keyed
where key_text is not null
group by all
having count(*) > 1
