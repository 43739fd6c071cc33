-- Every station object of every usable information response, typed.
with items as (
    select feed, fetch_no, fetched_at,
        unnest(json_extract(stations, '$[*]')) as item,
        unnest(range(cast(json_array_length(stations) as bigint))) as item_no
    from {{usable_station_feeds}}
), texts as (
    select *, list_transform(
        ['station_id', 'name', 'lat', 'lon', 'capacity', 'region_id'],
        lambda key: case when json_type(item, '$.' || key) not in ('OBJECT', 'ARRAY')
            then json_extract_string(item, '$.' || key) end
    ) as texts
    from items
    where json_type(item) = 'OBJECT'
)
select feed, fetch_no, cast(item_no as int) as item_no, texts[1] as station_id, texts[2] as name,
    if(isfinite(try_cast(texts[3] as double)), try_cast(texts[3] as double), null) as lat,
    if(isfinite(try_cast(texts[4] as double)), try_cast(texts[4] as double), null) as lon,
    if(regexp_full_match(trim(texts[5]), '[+-]?\d+'), try_cast(texts[5] as bigint), null)
        as capacity,
    texts[6] as region_id, fetched_at
from texts
