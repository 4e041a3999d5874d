select *,
       case when regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') then
           [if(field like '"%', replace(field[2:-2], '""', '"'), field)
            for field in regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)]
       end as fields
from flight_csv
