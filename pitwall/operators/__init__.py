"""DataFrame -> DataFrame operators.  Key, time and order columns are parameters."""
