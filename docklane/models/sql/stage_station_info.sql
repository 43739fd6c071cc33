select * exclude (feed, item_no, ingest_ts),
    if(lon < -74.02 and lat > 40.66, 'jc', 'nyc') as city, ingest_ts
from {{load_station_info}}
