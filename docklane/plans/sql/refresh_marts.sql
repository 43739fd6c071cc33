with refreshed as (select * from {{mart_demand_weather}} where activity_date >= date '2026-05-29')
select * from refreshed
union all
select * from {{earlier_demand}} anti join refreshed using (activity_date)
