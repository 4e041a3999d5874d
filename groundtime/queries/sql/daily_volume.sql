select make_date(year, month, day) as flight_date, count(*) as row_count from flights group by 1
