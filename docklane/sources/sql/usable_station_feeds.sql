-- The information responses that hold a station list, numbered per feed in time order.
select *, row_number() over (partition by feed order by fetched_at, fetch_id) as fetch_no
from (
    select * exclude (payload),
        json_extract(if(json_valid(payload), payload, null), '$.data.stations') as stations
    from station_feeds
)
where json_type(stations) = 'ARRAY'
