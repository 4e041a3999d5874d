with recursive nodes as materialized (
    select *, row_number() over (order by ingested_at desc, flight_number, tail_number, scheduled_departure) as id
    from (${merged})
),
links as (
    select a.id, b.id as other from nodes a join nodes b using (flight_date, airline, origin_airport)
    where a.id != b.id
      and (a.flight_number = b.flight_number)::int + (a.scheduled_departure = b.scheduled_departure)::int
          + (a.tail_number = b.tail_number and a.tail_number != 'UNKNOWN')::int >= 2
),
reached(id, other) as (
    select id, other from links
    union
    select reached.id, links.other from reached join links on links.id = reached.other
),
leads as (
    select id as lead_id, flight_number as lead_flight_number, tail_number as lead_tail_number,
           scheduled_departure as lead_scheduled_departure
    from nodes
)
select ${business_key}, group_size, lead_flight_number, lead_tail_number, lead_scheduled_departure
from (select id, count(*) as group_size, min(other) as lead_id from reached group by id)
join nodes using (id) join leads using (lead_id)
