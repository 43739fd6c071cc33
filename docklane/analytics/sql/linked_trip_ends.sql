-- Departures and arrivals at their feed station and in UTC. Summer time runs from 03:00 on the
-- second Sunday of March until 02:00 on the first Sunday of November.
with ends as (
    select ride_id, rideable_type, unnest([true, false]) as is_departure,
        unnest([start_station_id, end_station_id]) as station_id,
        unnest([started_at, ended_at]) as seen_at
    from {{clean_trips}}
), dated as (
    select *, make_date(year(seen_at), 3, 14) as march, make_date(year(seen_at), 11, 7) as november
    from ends
)
select ride_id, rideable_type, is_departure, feed_station_id,
    seen_at + to_hours(if(
        seen_at >= march - to_days(dayofweek(march)) + interval 3 hour
        and seen_at < november - to_days(dayofweek(november)) + interval 2 hour, 4, 5)) as seen_utc
from dated join {{station_crosswalk}} using (station_id)
where feed_station_id is not null
