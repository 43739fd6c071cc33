-- The dates on which any trip starts.
select distinct start_date as activity_date from {{clean_trips}}
