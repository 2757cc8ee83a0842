"""DataFrame → DataFrame analytics: validation, cleaning, price series,
portfolio panels, VaR, margin, exposure roll-ups, FX lookups, the margin
regression and the keyed contract upsert."""
