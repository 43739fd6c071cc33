with repaired as (select activity_date from {{repair_late_days}})
select * from {{mart_demand_weather}} semi join repaired using (activity_date)
union all
select * from {{earlier_demand}} anti join repaired using (activity_date)
