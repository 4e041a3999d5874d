(select min(flight_date) from stored) and (select max(flight_date) from stored)
