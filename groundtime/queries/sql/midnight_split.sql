with stored as (${silver})
select ${business_key}, charged_date, count(*)::int as minutes
from (${flown_minutes}) where charged_date between ${stored_range} group by all
