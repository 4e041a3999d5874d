with stored as (${silver}),
checks as (
    select count(*) - count(year) as blank_year, count(*) - count(month) as blank_month, count(*) - count(day) as blank_day,
           count(*) - count(nullif(trim(airline, ' '), '')) as blank_airline,
           count(*) - count(flight_number) as blank_flight_number,
           count(*) - count(nullif(trim(tail_number, ' '), '')) as blank_tail_number,
           count(*) - count(scheduled_departure) as blank_scheduled_departure, count(*) - count(flight_date) as blank_flight_date,
           (select count(*) from (select 1 from stored group by ${business_key} having count(*) > 1)) as repeated_keys
    from stored
)
unpivot checks on columns(*) into name check_name value failures
