${clock_offsets}
