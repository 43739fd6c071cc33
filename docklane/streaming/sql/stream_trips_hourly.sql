-- However the deliveries are cut, the stream ends where the batch model does.
select * from {{trips_hourly}}
