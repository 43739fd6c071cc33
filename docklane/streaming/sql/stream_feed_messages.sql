with status_messages as {{polled_messages}}
select message_id[1] as fetch_id, cast(message_id[2] as int) as item_no,
    columns('^(station_id|num_|is_|last_reported)'),
    message_id[3] as feed_last_updated, publish_time
from {{parsed_messages}}
