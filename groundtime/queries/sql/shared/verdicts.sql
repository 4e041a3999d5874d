with usual as (select count(*) as all_rows, count(distinct flight_date) as days from (${prepared_history})),
run_days as (
    select run_date, flight_date, count(*) as row_count, bool_and(usable) as usable
    from (${prepared_feed}) group by all
),
faults as (
    select run_date, sum(row_count)::bigint as feed_rows, concat_ws(',',
        case when count(*) filter (run_date - flight_date between 1 and 10) < 10 then 'MISSING_DAYS' end,
        case when bool_or(run_date - flight_date not between 1 and 10) then 'EXTRA_DAYS' end,
        case when bool_or(flight_date is not null and not (days > 0 and 4 * row_count * days between 2 * all_rows and 5 * all_rows))
             then 'UNUSUAL_VOLUME' end,
        case when not bool_and(usable) then 'UNUSABLE_ROWS' end) as reasons
    from run_days, usual group by run_date
)
select run_date, feed_rows, reasons = '' as accepted, reasons from faults
