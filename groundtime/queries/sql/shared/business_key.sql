year, month, day, airline, flight_number, tail_number, scheduled_departure
