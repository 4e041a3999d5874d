${repeated_records}
