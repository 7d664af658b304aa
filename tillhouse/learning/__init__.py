"""Machine learning alternatives to the business rules for segments, returns, demand and the catalog."""
