-- The deliveries that the event-time streams take.
select * from status_messages where received_at <= publish_time + interval 15 minute
