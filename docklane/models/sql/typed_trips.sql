-- Every raw trip record with typed values, and the first thing that is wrong with it.
with parsed as (
    select * exclude (started_at, ended_at, start_lat, start_lng, end_lat, end_lng),
        case when regexp_full_match(trim(columns('^(started|ended)_at$')),
                                    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            then try_cast(trim(columns('^(started|ended)_at$')) as timestamp) end,
        case when isfinite(try_cast(columns('_(lat|lng)$') as double))
            then try_cast(columns('_(lat|lng)$') as double) end
    from raw_trips
)
select *,
    if(contains(source_path, '/trips/jc/'), 'jc', 'nyc') as city,
    cast(floor(epoch(ended_at)) - floor(epoch(started_at)) as bigint) as trip_duration_sec,
    cast(started_at as date) as start_date,
    start_date between date '2024-06-01' and date '2026-05-31' as in_scope,
    case
        when ride_id is null then 'no_ride_id'
        when started_at is null or ended_at is null then 'bad_time'
        when start_station_id is null or end_station_id is null then 'no_station'
        when start_lat is null or start_lng is null then 'bad_position'
        when trip_duration_sec not between 60 and 86400 then 'bad_duration'
    end as fault
from parsed
