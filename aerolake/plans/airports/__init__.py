"""Airport traffic and route network analyses."""
