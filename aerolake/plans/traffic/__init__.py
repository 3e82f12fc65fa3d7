"""Global traffic analytics: subtotals, heat maps, hotspots and aircraft proximity."""
