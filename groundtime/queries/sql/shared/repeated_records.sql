select ${source_columns} from flights qualify count(*) over (partition by ${business_key}) > 1
