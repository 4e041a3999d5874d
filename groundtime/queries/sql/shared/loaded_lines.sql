-- The good lines of the delivered files, as one prepared batch.
with flight_feed as (select *, timestamp '2000-01-01' as ingested_at from (${typed_lines}))
${prepared_feed}
