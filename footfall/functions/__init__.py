"""Column expressions for message decoding, UTC time arithmetic and funnel metrics."""
