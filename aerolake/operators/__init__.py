"""General-purpose, skew-resistant DataFrame operators that avoid concentrating a hot key in one task."""
