"""Where records come from: the Parquet log, offset ranges of it, made-up sequences, and the
broker connector's options."""
