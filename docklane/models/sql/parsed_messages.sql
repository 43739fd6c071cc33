-- Every delivery with its JSON object, if it is one, and its typed fields.
with objects as (
    select *, case when json_valid(data) and starts_with(ltrim(data), '{') then data end as object
    from status_messages
), texts as (
    select *, list_transform(
        ['station_id', 'num_bikes_available', 'num_ebikes_available', 'num_docks_available',
         'num_bikes_disabled', 'num_docks_disabled', 'is_installed', 'is_renting', 'is_returning',
         'last_reported', 'ingest_ts'],
        lambda key: case when json_type(object, '$.' || key) not in ('OBJECT', 'ARRAY')
            then json_extract_string(object, '$.' || key) end
    ) as texts
    from objects
), typed as (
    select *,
        [if(regexp_full_match(trim(t), '[+-]?\d+'), try_cast(t as bigint), null) for t in texts]
            as integers,
        [map {'1': 1, 'true': 1, '0': 0, 'false': 0}[lower(t)] for t in texts] as flags
    from texts
)
select message_id, data, object, received_at,
    texts[1] as station_id,
    integers[2] as num_bikes_available, integers[3] as num_ebikes_available,
    integers[4] as num_docks_available, integers[5] as num_bikes_disabled,
    integers[6] as num_docks_disabled,
    flags[7] as is_installed, flags[8] as is_renting, flags[9] as is_returning,
    integers[10] as last_reported, texts[11] as fetch_ingest_ts_raw, publish_time
from typed
