with classes as (
    select publish_time, field,
        case
            when object is null then 'bad_json'
            when coalesce(json_type(object, '$.' || field), 'NULL') = 'NULL' then 'missing'
            when has_value then 'parsed'
            else 'unreadable'
        end as class
    from (
        select publish_time, object, columns('^(station_id|num_|is_|last_reported)') is not null
        from {{parsed_messages}}
    ) unpivot (has_value for field in (columns(* exclude (publish_time, object))))
)
select cast(publish_time as date) as publish_date, field,
    count(*) filter (class = 'parsed') as parsed,
    count(*) filter (class = 'missing') as missing,
    count(*) filter (class = 'unreadable') as unreadable,
    count(*) filter (class = 'bad_json') as bad_json
from classes
group by all
