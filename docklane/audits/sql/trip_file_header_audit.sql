with files as (
    select file_path,
        [line for line in regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n')
            if trim(line) <> ''] as lines,
        coalesce(string_split(lower(replace(lines[1], '"', '')), ','), []) as names,
        ['ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name',
         'start_station_id', 'end_station_name', 'end_station_id', 'start_lat', 'start_lng',
         'end_lat', 'end_lng', 'member_casual'] as canonical
    from trip_files
), measured as (
    select *,
        [list_position(names, c) for c in canonical if list_contains(names, c)] as positions,
        [len(string_split(regexp_replace(line, '"[^"]*"', '', 'g'), ',')) for line in lines[2:]]
            as widths
    from files
)
select file_path,
    regexp_matches(file_path, '/trips/[^/]+/[^/]+\.csv$') as is_read,
    coalesce(array_to_string([c for c in canonical if not list_contains(names, c)], ','), '')
        as missing_columns,
    coalesce(array_to_string([n for n in names if not list_contains(canonical, n)], ','), '')
        as extra_columns,
    positions <> list_sort(positions) as reordered,
    len(widths) as records,
    len([width for width in widths if width <> len(names)]) as ragged_records
from measured
