select *, failures = 0 as passed from (${key_failures})
