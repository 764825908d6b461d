"""DataFrame → DataFrame operators of the price and company jobs."""
