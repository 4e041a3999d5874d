with merged as (${merged})
select flight_date, airline, flight_number, scheduled_departure, count(other.tail_number) as candidate_count,
       case when count(other.tail_number) = 1 then min(other.tail_number) end as resolved_tail
from (select * from merged where tail_number = 'UNKNOWN')
left join (select * from merged where tail_number != 'UNKNOWN') other using (flight_date, airline, flight_number, scheduled_departure)
group by all
