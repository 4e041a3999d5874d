with stored as (${silver}), busy as (${leg_minutes}),
night_minutes as (
    select on_date as night_date, tail_number, (on_date - date '1970-01-01') * 1440 + unnest(range(1380, 1860)) as minute
    from (select distinct on_date, tail_number from busy where on_date between ${stored_range})
),
free as (
    select *, minute - row_number() over (partition by night_date, tail_number order by minute) as stretch
    from night_minutes anti join busy using (tail_number, minute)
),
longest as (
    select night_date, tail_number, min(minute) as begins, count(*) as minutes from free group by night_date, tail_number, stretch
    qualify row_number() over (partition by night_date, tail_number order by minutes desc, begins) = 1
)
select night_date, tail_number, timestamp '1970-01-01' + to_minutes(begins) as slot_start, coalesce(minutes, 0)::int as slot_minutes
from (select distinct night_date, tail_number from night_minutes) left join longest using (night_date, tail_number)
