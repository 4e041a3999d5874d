with recursive accepted as (
    select *, struct_pack(${payload}) as all_values, run_date - flight_date as age
    from (${accepted_run_rows} union all by name select * from (${silver}))
),
runs as (select run_date, row_number() over (order by run_date) as step from (select distinct run_date from accepted) where run_date is not null),
-- Each row in a run's correction window, with all earlier records of its flight, latest first.
compared as (
    select new.run_date, new.all_values, list({'run': old.run_date, 'values': old.all_values} order by old.run_date desc nulls last) as earlier
    from accepted new join accepted old using (${business_key})
    where new.age between 1 and 7 and (old.run_date is null or old.run_date < new.run_date)
    group by new.run_date, new.all_values, ${business_key}
),
-- Run by run: a run is credible unless it changes every row that the credible runs before it left.
judged(step, credible) as (
    select 0::bigint, []::date[]
    union all
    select runs.step, if(bool_and(stored is distinct from all_values) filter (stored is not null), credible, credible || [runs.run_date])
    from judged join runs on runs.step = judged.step + 1
    left join compared using (run_date),
    lateral (select [old.values for old in earlier if old.run is null or list_contains(credible, old.run)][1] as stored)
    group by runs.step, runs.run_date, credible
),
written as (from accepted where run_date is null or run_date in (select unnest(credible) from judged)),
lengths as (select range::int as feed_days from range(1, 11)),
flights_at_the_end as (
    select feed_days, last(all_values order by run_date nulls first) filter (age is null or age <= feed_days) as cut_values,
           last(all_values order by run_date nulls first) as whole_values
    from written, lengths group by feed_days, ${business_key}
),
shipped as (
    select feed_days, count(*) filter (flight_date is null or run_date - flight_date <= feed_days) as shipped_rows
    from (${prepared_feed}), lengths group by feed_days
)
select feed_days, shipped_rows,
       count(*) filter (cut_values is not null and cut_values is distinct from whole_values) as stale_flights,
       count(whole_values) filter (cut_values is null) as missing_flights
from shipped left join flights_at_the_end using (feed_days) group by all
