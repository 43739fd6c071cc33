with status_messages as (
    select data, publish_time, null as message_id, null as received_at from status_messages
    union all
    select data, publish_time, null, null from {{polled_messages}}
)
select * from {{station_status_changes}}
