"""Statistics and models built on the observations and the monthly fact table."""
