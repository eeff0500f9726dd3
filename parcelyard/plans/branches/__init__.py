"""Branch locations, revenue and vehicle demand."""
