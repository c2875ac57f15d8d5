"""Column functions: tokens, times, entity cleaning and the JSON wire format."""
