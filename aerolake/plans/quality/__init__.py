"""Data quality checks for the feed, the staging layer and the aircraft history."""
