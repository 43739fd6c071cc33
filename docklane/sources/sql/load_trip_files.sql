with files as (
    select file_path, landed_at, [
        [if(field like '"%"', replace(field[2:-2], '""', '"'), field)
            for field in regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        for line in regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') if trim(line) <> ''
    ] as lines
    from trip_files
    where regexp_matches(file_path, '/trips/[^/]+/[^/]+\.csv$')
), records as (
    select file_path, landed_at, [lower(name) for name in lines[1]] as names,
        unnest(lines[2:]) as fields
    from files
), ordered as (
    select *, [
        nullif(fields[list_position(names, name)], '')
        for name in ['ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name',
            'start_station_id', 'end_station_name', 'end_station_id', 'start_lat', 'start_lng',
            'end_lat', 'end_lng', 'member_casual']
    ] as v
    from records
), raw_trips as (
    select v[1] as ride_id, v[2] as rideable_type, v[3] as started_at, v[4] as ended_at,
        v[5] as start_station_name, v[6] as start_station_id, v[7] as end_station_name,
        v[8] as end_station_id, v[9] as start_lat, v[10] as start_lng, v[11] as end_lat,
        v[12] as end_lng, v[13] as member_casual, file_path as source_path, landed_at
    from ordered
)
select * from {{clean_trips}}
