with daily as (
    select start_station_id as station_id, start_date as activity_date, count(*) as trips
    from {{clean_trips}}
    group by all
), series as (
    select station_id, activity_date, coalesce(trips, 0) as departures
    from (select station_id, min(activity_date) as opened from daily group by station_id)
    join {{service_dates}} on activity_date >= opened
    left join daily using (station_id, activity_date)
)
select *, count(*) over baseline as baseline_days,
    avg(departures) over baseline as baseline_mean,
    stddev_samp(departures) over baseline as baseline_sd,
    (departures - baseline_mean) / baseline_sd as z_score
from series
window baseline as (
    partition by station_id order by activity_date
    range between interval 28 day preceding and interval 1 day preceding
)
qualify baseline_days >= 14 and min(departures) over baseline < max(departures) over baseline
    and round(abs(z_score), 6) > 3
