"""Feature tables per order, seller, product, category, review and location."""
