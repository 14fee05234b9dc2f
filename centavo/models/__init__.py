"""ML and statistical models on silver tables. Features are DataFrame aggregates, and training is also distributed."""
