with status_messages as {{timely_messages}}
select * from {{station_status_changes}}
