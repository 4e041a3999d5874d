-- Every minute of every operated flight of `stored`, with the day and the night that it is charged to, if any.
select *,
       case when minute >= -1440 and minute < 2880 then flight_date + floor(minute / 1440)::int end as charged_date,
       case when minute >= -60 and minute < 420 then flight_date - 1
            when minute >= 1380 and minute < 1860 then flight_date end as night_date
from (select ${business_key}, flight_date, unnest(range(start_minute, end_minute)) as minute from (${spans}))
