"""Column expressions: UTC time, strict JSON, the event schema, alert rules and key hashing."""
