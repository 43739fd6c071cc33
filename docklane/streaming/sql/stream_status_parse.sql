select * exclude (data)
from (select distinct * exclude (object, received_at) from {{parsed_messages}})
where station_id is not null
