with stored as (${after_accepted_runs})
${gold}
