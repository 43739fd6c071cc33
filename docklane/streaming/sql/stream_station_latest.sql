select station_id, publish_time, columns('^num_'), is_renting, is_returning, is_installed,
    last_reported
from {{stage_station_status}}
where station_id is not null
qualify row_number() over (
    partition by station_id
    order by publish_time desc, num_bikes_available desc nulls last,
        num_ebikes_available desc nulls last, num_docks_available desc nulls last,
        num_bikes_disabled desc nulls last, num_docks_disabled desc nulls last,
        is_renting desc nulls last, is_returning desc nulls last, is_installed desc nulls last,
        last_reported desc nulls last
) = 1
