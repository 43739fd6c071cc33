with envelopes as (
    select *, if(json_valid(payload), payload, null) as envelope from status_feeds
), fetches as (
    select feed, fetched_at,
        json_type(envelope, '$.data.stations') is not distinct from 'ARRAY' as usable,
        len([1 for item in json_extract(envelope, '$.data.stations[*]')
            if json_type(item) = 'OBJECT']) as listed,
        case when usable and json_type(envelope, '$.last_updated') in ('BIGINT', 'UBIGINT')
            then try_cast(json_extract(envelope, '$.last_updated') as bigint) end as updated
    from envelopes
)
select feed, date_trunc('hour', fetched_at) as fetch_hour, count(*) as fetches,
    count(*) filter (not usable) as unusable_fetches,
    count(*) filter (usable and listed = 0) as empty_fetches,
    count(updated) - count(distinct updated) as cached_fetches,
    cast(coalesce(sum(listed), 0) as bigint) as messages,
    cast(max(floor(epoch(fetched_at)) - updated) as bigint) as max_age_sec
from fetches
group by feed, fetch_hour
