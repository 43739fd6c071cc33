with sizes (relation, layer, row_count) as (
    select 'stage_trips', 'staging', count(*) from {{stage_trips}}
    union all select 'stage_weather', 'staging', count(*) from {{stage_weather}}
    union all select 'stage_station_status', 'staging', count(*) from {{stage_station_status}}
    union all select 'stage_station_info', 'staging', count(*) from {{stage_station_info}}
    union all select 'trip_stations', 'intermediate', count(*) from {{trip_stations}}
    union all select 'station_status_changes', 'intermediate', count(*)
        from {{station_status_changes}}
    union all select 'trips_hourly', 'intermediate', count(*) from {{trips_hourly}}
    union all select 'mart_station_hourly', 'marts', count(*) from {{mart_station_hourly}}
    union all select 'mart_demand_weather', 'marts', count(*) from {{mart_demand_weather}}
)
select relation, layer, row_count, count(*) filter (not passed) as failed_checks
from sizes left join {{declared_quality_checks}} using (relation)
group by all
