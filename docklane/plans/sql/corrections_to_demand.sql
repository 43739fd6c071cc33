-- The merged trips, written as records again, take the place of the raw ones.
with raw_trips as (
    select cast(columns(* exclude (city, trip_duration_sec, start_date, landed_at)) as varchar),
        '/trips/' || city || '/' as source_path, landed_at
    from {{merge_trip_deliveries}}
), raw_weather as (
    select * from raw_weather
    union all
    select * exclude (fetch_id, item_no) from {{load_weather}}
)
select * from {{mart_demand_weather}}
