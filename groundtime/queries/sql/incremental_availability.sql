with stored as (${merged})
${gold}
