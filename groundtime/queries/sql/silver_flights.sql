select * from (${silver}) where not exists (select * from (${key_failures}) where failures > 0)
