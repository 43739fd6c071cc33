-- Growing the history gives what rebuilding it gives.
select * from {{station_status_changes}}
