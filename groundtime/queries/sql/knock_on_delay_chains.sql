with recursive stored as (${silver}),
numbered as materialized (
    select *, starts - departure_delay as due,
           row_number() over (partition by tail_number order by starts - departure_delay, airline, flight_number, scheduled_departure) as leg_no
    from (${legs})
),
late as (select * from numbered where departure_delay >= 15),
held_up as (
    select this.* from late this join late previous on previous.tail_number = this.tail_number and previous.leg_no = this.leg_no - 1
    where previous.ends > this.due - 30
),
chains(tail_number, leg_no, reached, knock_on) as (
    select tail_number, leg_no, leg_no, 0::bigint from late anti join held_up using (tail_number, leg_no)
    union all
    select chains.tail_number, chains.leg_no, held_up.leg_no, knock_on + departure_delay
    from chains join held_up on held_up.tail_number = chains.tail_number and held_up.leg_no = reached + 1
)
select ${business_key}, departure_delay as first_delay, count(*) as chain_flights, max(knock_on) as knock_on_minutes
from chains join late using (tail_number, leg_no) group by all having count(*) > 1
