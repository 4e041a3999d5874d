select ${prepared_columns} from flight_feed
