-- The readings that differ from the one before, still numbered.
select * exclude (state)
from (select *, cast([*columns('^(num|is)_')] as varchar) as state from {{ordered_readings}})
qualify state is distinct from lag(state) over (partition by station_id order by place)
