"""Sources: change-log scans (batch, file stream, Kafka), envelope decoding,
replica dumps, snapshot bootstrap and dead-letter scans."""
