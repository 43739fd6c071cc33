select station_id, publish_time as valid_from,
    lead(publish_time) over (partition by station_id order by place) as valid_to,
    valid_to is null as is_current, columns('^num_'), is_renting, is_returning
from {{ordered_changes}}
qualify valid_to is distinct from valid_from
