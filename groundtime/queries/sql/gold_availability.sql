with stored as (${silver})
${gold}
