with stored as (${silver})
select 1::bigint as line_no, 'FLIGHT_DATE,AIRLINE,AVAILABILITY,NIGHT_AVAILABILITY' as line_text
union all
select 1 + row_number() over (order by flight_date, airline),
       concat_ws(',', flight_date, if(regexp_matches(airline, '[,"\r\n]'), '"' || replace(airline, '"', '""') || '"', airline),
                 availability, night_availability)
from (${gold})
