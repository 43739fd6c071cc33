with listings as (
    select * from {{listed_stations}}
    where station_id is not null
    qualify item_no = min(item_no) over (partition by feed, fetch_no, station_id)
), islands as (
    select *, fetch_no - row_number() over (
        partition by feed, station_id, name, lat, lon, capacity, region_id order by fetch_no
    ) as island
    from listings
), versions as (
    select feed, station_id, name, lat, lon, capacity, region_id,
        min(fetched_at) as valid_from, max(fetch_no) + 1 as fetch_no
    from islands
    group by feed, station_id, name, lat, lon, capacity, region_id, island
)
select feed, station_id,
    cast(row_number() over (partition by feed, station_id order by fetch_no) as int) as version,
    name, lat, lon, capacity, region_id, valid_from, fetched_at as valid_to
from versions left join {{usable_station_feeds}} using (feed, fetch_no)
