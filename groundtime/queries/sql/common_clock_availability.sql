with stored as (
    select flights.* replace (scheduled_departure_minute - coalesce(offset_minutes, 0) as scheduled_departure_minute)
    from (${silver}) flights left join (${clock_offsets}) on airport = origin_airport
)
${gold}
