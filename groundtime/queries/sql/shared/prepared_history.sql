select ${prepared_columns} from flights
