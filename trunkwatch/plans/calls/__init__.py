"""Jobs and queries for call records: decoding, counting and feed health monitoring."""
