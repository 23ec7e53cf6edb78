"""Reusable DataFrame transformations. Each assumes skewed data, where one hot key may hold a third of all rows."""
