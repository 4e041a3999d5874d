with keyed as (
    select [flight_date::varchar, airline, flight_number::varchar, tail_number, scheduled_departure::varchar] as business_key,
           business_key || [origin_airport] as plus_origin_airport,
           list_select(business_key, [1, 3, 4, 5]) as without_airline,
           list_select(business_key, [1, 2, 4, 5]) as without_flight_number,
           list_select(business_key, [1, 2, 3, 5]) as without_tail_number,
           list_select(business_key, [1, 2, 3, 4]) as without_scheduled_departure
    from (${prepared_history})
),
counts as (select candidate, count(*) as n from (unpivot keyed on columns(*) into name candidate value parts) group by candidate, parts)
select candidate, count(n) as distinct_keys, count(*) filter (n > 1) as repeated_keys, coalesce(sum(n - 1), 0)::bigint as surplus_rows
from (
    select unnest(['business_key', 'plus_origin_airport', 'without_airline', 'without_flight_number', 'without_tail_number',
                   'without_scheduled_departure']) as candidate
)
left join counts using (candidate) group by 1
