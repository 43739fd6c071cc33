select city, station_id, activity_hour, activity_date, columns('departure|arrival')
from {{refresh_marts}}
