"""DataFrame operators over the log, its catalogue and its cursor history."""
