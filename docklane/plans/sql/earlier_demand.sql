-- The demand mart as it was before the last deliveries landed.
with raw_trips as (select * from raw_trips where landed_at < timestamp '2026-05-31 00:00:00')
select * from {{mart_demand_weather}}
