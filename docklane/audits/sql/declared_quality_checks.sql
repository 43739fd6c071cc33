with trips as {{stage_trips}},
    status as {{stage_station_status}},
    info as {{stage_station_info}},
    demand as {{mart_demand_weather}},
    activity as {{mart_station_hourly}},
outcomes (relation, column_name, check_name, failures) as (
    select 'stage_trips', 'ride_id', 'not_null', count(*) from trips where ride_id is null
    union all select 'stage_trips', 'city', 'accepted_values', count(distinct city)
        from trips where city not in ('nyc', 'jc')
    union all select 'stage_weather', 'weather_hour', 'not_null', count(*)
        from {{stage_weather}} where weather_hour is null
    union all select 'stage_station_status', 'station_id', 'not_null', count(*)
        from status where station_id is null
    union all select 'stage_station_status', 'publish_time', 'not_null', count(*)
        from status where publish_time is null
    union all select 'stage_station_info', 'station_id', 'not_null', count(*)
        from info where station_id is null
    union all select 'stage_station_info', 'station_id', 'unique', count(station_id)
        from (select station_id from info group by station_id having count(*) > 1)
    union all select 'stage_station_info', 'city', 'accepted_values', count(distinct city)
        from info where city not in ('nyc', 'jc')
    union all select 'mart_station_hourly', 'station_id', 'not_null', count(*)
        from activity where station_id is null
    union all select 'mart_station_hourly', 'departures', 'not_null', count(*)
        from activity where departures is null
    union all select 'mart_demand_weather', 'departures', 'not_null', count(*)
        from demand where departures is null
    union all select 'mart_demand_weather', 'city', 'accepted_values', count(distinct city)
        from demand where city not in ('nyc', 'jc')
)
select *, failures = 0 as passed from outcomes
