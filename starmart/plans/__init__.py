"""Retail plans: the star schema, the sales mart, reports and checks, as DataFrame transformations."""
