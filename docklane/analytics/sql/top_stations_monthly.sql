with monthly as (
    select city, cast(date_trunc('month', activity_date) as date) as "month", station_id,
        station_name, cast(sum(departures) as bigint) as departures
    from {{mart_station_hourly}}
    where departures > 0
    group by all
), ranked as (
    select city, "month",
        cast(row_number() over (partition by city, "month" order by departures desc, station_id)
            as int) as station_rank,
        station_id, station_name, departures,
        departures / sum(departures) over (partition by city, "month") as share
    from monthly
)
select this.*, previous.station_rank as previous_rank
from ranked as this left join ranked as previous
    on previous.city = this.city and previous.station_id = this.station_id
    and previous."month" + interval 1 month = this."month"
where this.station_rank <= 10
