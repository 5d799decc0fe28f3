"""DataFrame-to-DataFrame jobs of the shop, grouped by subject."""
