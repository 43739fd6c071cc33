select city, cast(cast(landed_at as date) - start_date as int) as delay_days, count(*) as trips,
    sum(count(*)) over (partition by city order by delay_days)
        / sum(count(*)) over (partition by city) as share_landed
from {{trip_versions}}
where preference = 1 and in_scope
group by city, delay_days
