select ride_id, source_path, landed_at, fault as reason
from {{typed_trips}}
where fault is not null
union all
select ride_id, source_path, landed_at, if(preference > 1, 'duplicate', 'out_of_scope')
from {{trip_versions}}
where preference > 1 or not in_scope
