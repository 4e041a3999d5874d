* replace (coalesce(tail_number, 'UNKNOWN') as tail_number),
case when year between 1 and 9999 then try(make_date(year, month, day)) end as flight_date,
((trunc(scheduled_departure / 100)::bigint * 60 + scheduled_departure % 100) % 1440)::int as scheduled_departure_minute,
((trunc(departure_time / 100)::bigint * 60 + departure_time % 100) % 1440)::int as departure_minute,
((trunc(arrival_time / 100)::bigint * 60 + arrival_time % 100) % 1440)::int as arrival_minute
