"""Business rule transformations for pricing, promotions, currencies, segments and returns."""
