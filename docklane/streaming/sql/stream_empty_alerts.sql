with status_messages as {{timely_messages}},
overdue as (
    select station_id, min(publish_time) over (partition by station_id, ended_at) as empty_since,
        publish_time as alert_at, is_renting
    from {{zero_readings}}
    where kind = 'empty'
    qualify alert_at >= empty_since + interval 30 minute
)
select * from overdue
qualify alert_at = min(alert_at) over (partition by station_id, empty_since)
