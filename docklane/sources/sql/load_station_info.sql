select * exclude (fetch_no, fetched_at), fetched_at as ingest_ts
from {{listed_stations}}
semi join (select feed, max(fetch_no) as fetch_no from {{usable_station_feeds}} group by feed)
    using (feed, fetch_no)
