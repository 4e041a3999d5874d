select flight_date, airline, sum(availability)::bigint as availability, sum(night_availability)::bigint as night_availability
from (${aircraft_days}) group by all
