"""Reading the landed inputs and writing versioned tables."""
