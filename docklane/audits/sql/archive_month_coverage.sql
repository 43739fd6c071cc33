with expected as (
    select unnest(['nyc', 'jc']) as city, strftime(range, '%Y%m') as digits
    from range(date '2024-06-01', date '2026-06-01', interval 1 month)
), present as (
    select *, if(starts_with(archive_key, 'JC-'), 'jc', 'nyc') as city,
        regexp_extract(archive_key, '\d{6}') as digits
    from trip_archives
    where regexp_full_match(archive_key, '(JC-)?\d{6}-[a-z0-9]+-tripdata(\.csv)?\.zip')
)
select city, cast(digits as int) as "month", count(archive_key) as archives,
    cast(coalesce(sum(octet_length(zip_bytes)), 0) as bigint) as total_bytes,
    min(archive_key) as first_key, max(modified_at) as last_modified_at
from expected left join present using (city, digits)
group by all
