select flight_date, airline,
       case when old.availability is null then 'added' when new.availability is null then 'removed' else 'changed' end as change_type,
       old.availability as old_availability, new.availability as new_availability,
       old.night_availability as old_night_availability, new.night_availability as new_night_availability,
       coalesce(new.availability, 0) - coalesce(old.availability, 0) as availability_change,
       coalesce(new.night_availability, 0) - coalesce(old.night_availability, 0) as night_change
from (with stored as (${silver}) ${gold}) old
full join (with stored as (${merged}) ${gold}) new using (flight_date, airline)
where old.availability is distinct from new.availability or old.night_availability is distinct from new.night_availability
