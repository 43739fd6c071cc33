with earlier as (
    with raw_trips as (select * from raw_trips where landed_at < timestamp '2026-05-31 00:00:00'),
        station_feeds as (
            select * from station_feeds where fetched_at < timestamp '2026-05-31 00:00:00'
        ),
        weather_payloads as (
            select * from weather_payloads where fetched_at < timestamp '2026-06-08 00:00:00'
        )
    select * from {{raw_table_sizes}}
)
select 1 as run_no, relation, true as replaced, row_count, newest_at from earlier
union all select 2, relation, false, row_count, newest_at from earlier
union all select 3, relation, true, row_count, newest_at from {{raw_table_sizes}}
