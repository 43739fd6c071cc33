select station_id, seen.station_name, count(*) as sightings,
    min(seen_at) as first_seen, max(seen_at) as last_seen,
    seen.station_name is not distinct from newest.station_name as is_current
from {{trip_ends}} as seen left join {{trip_stations}} as newest using (station_id)
where seen.station_name is not null
group by all
