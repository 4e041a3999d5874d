select *,
       coalesce(flight_date is not null and flight_number is not null and scheduled_departure is not null
                and trim(airline, ' ') != '' and trim(tail_number, ' ') != '', false) as usable
from (select ${prepared_columns} from flight_feed)
