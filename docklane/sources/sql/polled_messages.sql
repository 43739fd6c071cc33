-- A status message for each station of each poll; its id is the poll, the place and the feed time.
with envelopes as (
    select *, if(json_valid(payload), payload, null) as envelope from status_feeds
), items as (
    select fetch_id, fetched_at,
        case when json_type(envelope, '$.last_updated') in ('BIGINT', 'UBIGINT')
            then try_cast(json_extract(envelope, '$.last_updated') as bigint) end as updated,
        unnest(json_extract(envelope, '$.data.stations[*]')) as item,
        unnest(range(cast(json_array_length(envelope, '$.data.stations') as bigint))) as item_no
    from envelopes
)
select [fetch_id, item_no, updated] as message_id, cast(item as varchar) as data,
    fetched_at as publish_time, fetched_at as received_at
from items
where json_type(item) = 'OBJECT'
