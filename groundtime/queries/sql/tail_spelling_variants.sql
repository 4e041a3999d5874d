with spellings as (
    select tail_number, count(*) as row_count, min(flight_date) as first_day, max(flight_date) as last_day,
           upper(regexp_replace(tail_number, '[^A-Za-z0-9]', '', 'g')) as plain
    from (select * from (${prepared_history}) union all by name select * from (${prepared_feed}))
    where tail_number != 'UNKNOWN' group by tail_number
)
select * from (
    select one.tail_number, first(other.tail_number order by other.row_count desc, other.tail_number) as usual_tail,
           one.row_count, one.first_day, one.last_day
    from spellings one
    join spellings other on one.plain in (other.plain, regexp_replace(other.plain, '^[A-Z]+([0-9])', '\1'))
    where one.plain != '' group by all
)
where tail_number != usual_tail
