-- One reading per station and instant.
select * exclude (place)
from {{ordered_readings}}
qualify place = max(place) over (partition by station_id, publish_time)
