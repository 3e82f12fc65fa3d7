"""Track analysis over each aircraft's time-ordered positions: flights, crossings, episodes and position jumps."""
