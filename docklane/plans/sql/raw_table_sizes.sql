-- The size and the newest time of each loaded table.
select 'clean_trips' as relation, count(*) as row_count, max(started_at) as newest_at
from {{clean_trips}}
union all select 'load_station_info', count(*), max(ingest_ts) from {{load_station_info}}
union all select 'load_weather', count(*), max(ingest_ts) from {{load_weather}}
