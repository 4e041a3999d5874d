with recursive seen as (
    select origin_airport, destination_airport,
           ((arrival_minute - departure_minute - elapsed_time::bigint + 720) % 1440 + 1440) % 1440 - 720 as shift
    from (${silver}) where origin_airport != destination_airport and shift is not null
),
tallies as (
    select least(origin_airport, destination_airport) as low, greatest(origin_airport, destination_airport) as high,
           if(origin_airport < destination_airport, shift, -shift) as difference, count(*) as n
    from seen group by all
),
pairs as (select low, high, first(difference order by n desc, difference) as difference, sum(n) as n from tallies group by all),
links as (select low as parent, high as child, difference, n from pairs union all select high, low, -difference, n from pairs),
root as (select origin_airport as airport from seen group by 1 order by count(*) desc, 1 limit 1),
walks(airport, hops) as (
    select airport, 0 from root
    union
    select child, hops + 1 from walks join links on parent = airport where hops < (select count(distinct child) from links)
),
levels as (select airport, min(hops) as hops from walks group by 1),
parents as (
    select links.* from links join levels here on here.airport = child join levels there on there.airport = parent
    where there.hops = here.hops - 1
    qualify row_number() over (partition by child order by n desc, parent) = 1
),
tree(airport, hops, parent_airport, offset_minutes) as (
    select airport, 0, null::varchar, 0 from root
    union all
    select child, hops + 1, parent, (offset_minutes + difference)::int from tree join parents on parent = airport
)
select * from (select distinct child as airport from links) left join tree using (airport)
