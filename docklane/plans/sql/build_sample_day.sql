with raw_trips as (
    select * from raw_trips
    where ride_id in (select ride_id from {{clean_trips}} where start_date = date '2025-05-01')
)
select * from {{mart_demand_weather}}
