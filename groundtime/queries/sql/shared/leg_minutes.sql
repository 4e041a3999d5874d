select *, date '1970-01-01' + (minute // 1440)::int as on_date
from (select tail_number, airline, unnest(range(starts, ends)) as minute from (${legs}))
