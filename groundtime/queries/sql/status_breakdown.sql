select cancelled, diverted, count(*) as row_count, count(*) filter (coalesce(trim(tail_number, ' '), '') = '') as blank_tail_rows,
       count(*) - count(departure_time) as null_departure, count(*) - count(arrival_time) as null_arrival,
       count(*) - count(elapsed_time) as null_elapsed
from flights group by all
