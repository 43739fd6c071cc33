select date_trunc('hour', publish_time) as publish_hour,
    count(*) as deliveries,
    count(*) - count(distinct message_id) as redeliveries,
    count(*) filter (received_at > publish_time + interval 900 second) as late_deliveries,
    max(epoch(received_at - publish_time)) as max_delay_sec,
    count(distinct station_id) as stations,
    count(distinct station_id) filter (epoch(publish_time) - last_reported > 3600) as stale_stations
from {{parsed_messages}}
group by all
