"""Domain-free DataFrame operators used by the screening stages."""
