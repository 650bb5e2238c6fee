"""USD-to-VND exchange rates, derived from stored API replies and bank pages."""
