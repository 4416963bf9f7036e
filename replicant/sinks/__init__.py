"""Sinks: the file replica, dead-letter sinks and the JDBC target."""
