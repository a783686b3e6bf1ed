"""Pizza delivery analyses: orders, couriers, recipes and ingredients, pricing."""
