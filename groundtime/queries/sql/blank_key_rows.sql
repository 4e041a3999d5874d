select table_name, ${business_key}, cancelled, diverted, source,
       concat_ws(',', if(year is null, 'year', null), if(month is null, 'month', null), if(day is null, 'day', null),
                 if(coalesce(trim(airline, ' '), '') = '', 'airline', null), if(flight_number is null, 'flight_number', null),
                 if(coalesce(trim(tail_number, ' '), '') = '', 'tail_number', null),
                 if(scheduled_departure is null, 'scheduled_departure', null)) as blank_columns
from (select 'flights' as table_name, * from flights union all by name select 'flight_feed' as table_name, * from flight_feed)
where blank_columns != ''
