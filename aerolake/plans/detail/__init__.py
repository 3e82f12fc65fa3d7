"""The detail layer: deduplicated, enriched facts and the SCD Type 2 aircraft history."""
