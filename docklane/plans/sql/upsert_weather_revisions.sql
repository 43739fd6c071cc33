with raw_weather as (
    select * from raw_weather
    union all
    select * exclude (fetch_id, item_no) from {{load_weather}}
)
select * from {{hourly_weather}}
