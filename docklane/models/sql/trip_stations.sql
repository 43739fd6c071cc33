select station_id, station_name, lat, lon,
    if(lon < -74.02 and lat > 40.66, 'jc', 'nyc') as station_city
from {{trip_ends}}
where lat is not null and lon is not null
qualify row_number() over (
    partition by station_id order by seen_at desc, station_name desc nulls last, lat desc, lon desc
) = 1
