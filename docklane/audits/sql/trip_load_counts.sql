with judged as (
    select *, 'invalid' as fate from {{typed_trips}} where fault is not null
    union all by name
    select *, if(preference > 1, 'duplicate', if(in_scope, 'kept', 'out_of_scope')) as fate
    from {{trip_versions}}
)
select source_path, city, count(*) as rows_read,
    count(*) filter (fate = 'kept') as rows_kept,
    count(*) filter (fate = 'invalid') as rows_invalid,
    count(*) filter (fate = 'duplicate') as rows_duplicate,
    count(*) filter (fate = 'out_of_scope') as rows_out_of_scope,
    count(*) filter (fate = 'kept' and cast(landed_at as date) - start_date > 3) as rows_late
from judged
group by all
